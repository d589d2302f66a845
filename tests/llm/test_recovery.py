"""Tests that operators return the same results when shuffle output is lost mid-job."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from shiftloom.llm import blocks, queries
from tests.llm.support import to_sorted_tuples


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output once per job."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    affected_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert affected_job_ids


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.passage_dedup,
        queries.fuzzy_line_dedup,
        queries.shingle_jaccard_groups,
        queries.sequence_packing,
    ],
)
def test_results_are_unchanged_with_shuffle_loss_and_relays(
    spark, sample_dir, configure, monkeypatch, query
):
    configure("spark.sql.shuffle.partitions", 4)
    expected = to_sorted_tuples(query(spark, sample_dir))
    monkeypatch.setattr(blocks, "_FAN_OUT", 2)
    with losing_shuffle_output(spark):
        actual = to_sorted_tuples(query(spark, sample_dir))
    assert actual == expected
