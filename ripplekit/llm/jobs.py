"""Jobs that run each operator on the input tables and return a compact report.

Reports contain counts and checksums instead of texts and token ids, so that two runs can be compared cheaply. Call
the operators directly to get the texts, spans and files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ripplekit.llm.decontamination import find_benchmark_text
from ripplekit.llm.extraction import extract_main_text
from ripplekit.llm.neighbours import nearest_neighbours
from ripplekit.llm.packing import tokenize_and_split_documents, pack
from ripplekit.llm.secret_scan import FORMS, find_secrets
from ripplekit.llm.simhash import simhash_groups
from ripplekit.llm.spans import total_span_length
from ripplekit.llm.substrings import remove_repeated_windows
from ripplekit.llm.suffix_dedup import remove_repeated_bytes
from ripplekit.llm.token_files import read_token_files, write_token_files
from ripplekit.llm.tokens import ids_to_bytes, vocabulary_path
from ripplekit.llm.toxicity import ToxicityModel, fit_model
from ripplekit.sources.folders import UniqueFolder
from ripplekit.sources.versions import VersionedTables
from ripplekit.sources.workspace import Workspace

SEQUENCE_LENGTH = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"

# Labels are split into folds by a checksum of the id. Fold 0 is held out from training.
_NUM_FOLDS = 5


def vector_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 20,
    query_step: int = 20,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_step == 0), k
    )
    return _save_report(neighbours, "vector_neighbours", output_dir)


def window_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = 13,
) -> DataFrame:
    """Remove word windows seen in earlier documents, then count removed words and hash each remaining text."""
    deduplicated = remove_repeated_windows(
        _read_document_texts(spark, data_dir), window, keep_layout=False
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    report = deduplicated.select(
        "doc_id", "n_words", total_span_length("removed").alias("n_removed"), digest
    )
    return _save_report(report, "window_dedup", output_dir)


def suffix_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_length: int = 100,
) -> DataFrame:
    """Deduplicate long substrings, then count the removed bytes and hash the remaining bytes of each document."""
    report = remove_repeated_bytes(
        _read_document_texts(spark, data_dir), min_length
    ).select(
        "doc_id",
        (length("kept_bytes") + total_span_length("removed")).alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return _save_report(report, "suffix_dedup", output_dir)


def toxicity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document for toxicity, and flag those held out for evaluation."""
    documents = _read_document_texts(spark, data_dir)
    scored = fit_toxicity(documents, data_dir).score(documents)
    predicted = (col("score") >= 0.5).cast("int")
    report = scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )
    return _save_report(report, "toxicity_scores", output_dir)


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = 10,
) -> DataFrame:
    """Count, per document, the words that overlap the benchmark and the benchmark items they match."""
    matches = find_benchmark_text(
        _read_document_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window,
    )
    report = matches.select(
        "doc_id",
        "n_words",
        total_span_length("hits").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
        "hits",
    )
    return _save_report(report, "benchmark_contamination", output_dir)


def secret_spans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """List each document's secrets as kind:start:end, and count and hash those that match a known format."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    report = find_secrets(
        _read_document_texts(spark, data_dir), false_discovery_rate
    ).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in FORMS),
        sha2(format_spans(filter_by_kind(*FORMS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
    return _save_report(report, "secret_spans", output_dir)


def simhash_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups = simhash_groups(
        _read_document_texts(spark, data_dir), shingle_words, max_distance
    )
    report = groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
    return _save_report(report, "simhash_components", output_dir)


def page_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    report = extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
    return _save_report(report, "page_texts", output_dir)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    capacity: int = SEQUENCE_LENGTH,
    vocabulary: str = PACKING_VOCABULARY,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens, and report each piece's sequence and offset."""
    plan = build_packing_plan(
        _read_document_texts(spark, data_dir),
        capacity,
        vocabulary,
        tokenizer_dir,
        end_id,
    )
    return _save_report(plan, "packed_pieces", output_dir)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents' token ids as ORC files, then read them back to build the report.

    The files are written to a new folder, whose path is recorded in the workspace under ``token_files``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    folder = UniqueFolder(workspace.output, "token_files").path
    write_token_files(
        _read_document_texts(spark, data_dir),
        folder,
        vocabulary_path(vocabulary, tokenizer_dir),
        end_id,
    )
    workspace.record("token_files", folder)
    report = (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32(ids_to_bytes("ids")))
        .drop("ids")
    )
    return _save_report(report, "token_export", output_dir)


def fit_toxicity(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the input labels, excluding the held-out fold."""
    return fit_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def build_packing_plan(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    vocabulary: str = PACKING_VOCABULARY,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split_documents(
        documents, vocabulary_path(vocabulary, tokenizer_dir), end_id, capacity
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all its columns, since metadata columns vary between corpora."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _save_report(report: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Save the report as a new table version if ``output_dir`` is set."""
    if not output_dir:
        return report
    with VersionedTables(report.sparkSession, output_dir).new_version() as version:
        return version.replace(name, report)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS).eqNullSafe(
        0
    )


def _count(items: Column | str) -> Column:
    return size(items).cast("long")
