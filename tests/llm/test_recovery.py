"""Test that corpus jobs return the same rows after repeated shuffle file loss, as happens when an executor is lost."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerfold.llm import queries

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all map outputs whenever a job starts. Yield a set that is filled with retried stage IDs on exit."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    seen_job_ids = set()
    retried_stage_ids = set()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")

    def drop_map_outputs():
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                seen_job_ids.update(new_job_ids)

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        fault_injector.join()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in filter(None, map(status_tracker.getJobInfo, seen_job_ids))
        for stage_id in job.stageIds
    )
    retried_stage_ids.update(
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )


def collect_row_hashes(df):
    return Counter(df.select(F.xxhash64(F.to_json(F.struct("*")))).collect())


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.repeated_passages,
        queries.archived_pages,
        queries.collocations,
        queries.toxicity_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_dir, query):
    baseline = collect_row_hashes(query(spark, sample_dir))
    with losing_shuffle_files(spark) as retried_stage_ids:
        assert collect_row_hashes(query(spark, sample_dir)) == baseline
    assert retried_stage_ids
