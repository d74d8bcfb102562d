"""Tests that corpus jobs produce the same results after executor loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ripplekit.llm import jobs, repeats
from tests.llm.corpus import needs_vocabularies
from tests.support import assert_same_rows

_POLL_SECONDS = 0.01


@contextmanager
def losing_executors(spark):
    """Drop all cached blocks and shuffle output once during each Spark job. Yield the affected job IDs."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    spark_env = sc._jsc.sc().env()

    def inject_failures():
        while not stop_event.wait(_POLL_SECONDS):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                affected_job_ids.update(new_job_ids)
                for rdd_id in sc._jsc.getPersistentRDDs().keySet():
                    spark_env.blockManager().removeRdd(rdd_id)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@needs_vocabularies
@pytest.mark.parametrize(
    "job",
    [
        jobs.window_dedup,
        jobs.suffix_dedup,
        jobs.token_export,
        jobs.page_texts,
        jobs.vector_neighbours,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_job_recovers_from_repeated_shuffle_output_loss(spark, sample, job):
    expected = job(spark, sample.path).collect()
    with losing_executors(spark) as affected_job_ids:
        actual = job(spark, sample.path).collect()
    assert affected_job_ids and expected
    assert_same_rows(actual, expected)


def test_bucket_output_is_independent_of_batch_order():
    counter = repeats._OccurrenceCounter(
        lambda _, doc_ids: (doc_ids > 2, doc_ids <= 2), fan_out=3
    )
    map_outputs = np.random.default_rng(0).integers(5, size=(4, 6, 30))
    packed_batches = pa.concat_tables(
        counter.forward(occurrences, 0, 0) for occurrences in map_outputs
    )
    assert counter.forward(repeats._unpack(packed_batches), 0, 1) == counter.forward(
        repeats._unpack(packed_batches[::-1]), 0, 1
    )
