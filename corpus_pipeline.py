"""Pipeline that turns raw documents into packed training sequences.

Drops toxic documents, near duplicates and benchmark-contaminated documents, in that order, then redacts secrets
and packs the result. Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
all but the last preserve the columns of ``docs``. Every stage treats null text as empty and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplekit.llm.decontamination import drop_contaminated
from ripplekit.llm.jobs import fit_toxicity, build_packing_plan, read_table
from ripplekit.llm.secret_scan import redact_secrets
from ripplekit.llm.simhash import drop_near_duplicates
from ripplekit.operators.lineage import (
    materialize,
    create_scratch_folder,
    scratch_space,
)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all rows if none is labelled toxic."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Update ``n_chars``, if present, where the text changes."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage and deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with scratch_space():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
