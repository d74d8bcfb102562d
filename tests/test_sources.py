"""Tests for versioned tables, folders, document collections and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from ripplekit.session import map_concurrently, get_shared_folder, sql_settings
from ripplekit.sources.collections import DocumentCollection
from ripplekit.sources.versions import MAX_PARTS, VersionedTables
from ripplekit.sources.workspace import Workspace
from tests.support import Tables, assert_same_rows


def test_failed_write_preserves_previous_version(spark, output):
    tables = VersionedTables(spark, output)
    with tables.new_version() as version:
        version.replace("numbers", spark.range(3))
    failing_df = spark.range(1).filter(raise_error("disk full").isNull())
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="disk full"
    ), tables.new_version() as version:
        version.notes["progress"] = "half way"
        version.replace_all({"numbers": spark.range(5), "others": failing_df})
    for latest in (tables.latest, VersionedTables(spark, output).latest):
        assert (latest.number, latest.notes, latest.read("numbers").count()) == (
            1,
            {},
            3,
        )


def test_write_conflict_rejects_second_writer(spark, output):
    first_writer = Workspace(spark, "", output)
    second_writer = Workspace(spark, "", output)
    assert first_writer.notes == second_writer.notes == {}
    first_writer.record("owner", "first")
    with pytest.raises(FileExistsError):
        second_writer.record("owner", "second")
    assert Workspace(spark, "", output).notes == {"owner": "first"}


def test_upsert_keeps_latest_row_per_key_and_limits_part_count(spark, output):
    tables = VersionedTables(spark, output)
    n_upserts = MAX_PARTS + 2
    for i in range(n_upserts):
        with tables.new_version() as version:
            version.upsert(
                "table", spark.range(i, i + 2).withColumn("upsert", lit(i)), ["id"]
            )
    assert len(tables.latest.parts("table")) == 2
    assert_same_rows(
        tables.latest.read("table"),
        [(key, min(key, n_upserts - 1)) for key in range(n_upserts + 1)],
    )


def test_progress_folder_is_reused_only_for_same_input_and_options(
    spark, tmp_path, output
):
    def get_progress_folder(*options):
        return Workspace(spark, str(tmp_path), output).progress_folder(
            "job", ["nation"], *options
        )

    Tables.write(tmp_path, nation=[(0, "one")])
    initial_folder = get_progress_folder(0.85)
    assert get_progress_folder(0.85) == initial_folder != get_progress_folder(0.5)
    Tables.write(tmp_path, nation=[(0, "one"), (1, "another")])
    assert get_progress_folder(0.85) != initial_folder


def test_document_load_raises_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "documents.json").write_text('{"depth": 1}\n{"depth": "deep"}\n')
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        DocumentCollection(str(tmp_path)).load(spark, "depth INT").collect()


def test_repr_hides_connector_options():
    # Dummy password used only by this test.
    assert "not-a-secret" not in repr(
        DocumentCollection(None, "connector", {"password": "not-a-secret"})
    )


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    original_folder = get_shared_folder(spark)
    with sql_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with sql_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Path(Workspace(spark, "").output.path).parent == tmp_path
    assert get_shared_folder(spark) == original_folder


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext

    def get_count_and_team(n):
        return spark.range(n).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "risk")
    try:
        results = map_concurrently(spark, get_count_and_team, [3, 1, 2])
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(3, "risk"), (1, "risk"), (2, "risk")]
