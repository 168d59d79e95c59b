"""A lost executor takes its shuffle files with it. Every job must give the same rows when Spark recomputes those."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from noticemart.llm import jobs
from noticemart.llm.batches import ship_package
from tests.llm.corpus import row_counts

JOBS = [
    jobs.near_duplicate_classes,
    jobs.documents_without_repeated_lines,
    jobs.embedding_duplicate_classes,
    jobs.repeated_passage_report,
    jobs.source_mix,
    jobs.exact_duplicate_classes,
    jobs.archived_pages,
    jobs.packed_pieces,
    jobs.document_languages,
    jobs.document_token_counts,
]


@contextmanager
def losing_shuffle_files(spark, every_seconds: float):
    """Make Spark forget all shuffle files again and again, as it does for an executor that is gone."""
    environment = spark.sparkContext._jsc.sc().env()
    ended = threading.Event()

    def lose() -> None:
        while not ended.wait(every_seconds):
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )

    with ThreadPoolExecutor(max_workers=1) as pool:
        losses = pool.submit(lose)
        try:
            yield
        finally:
            ended.set()
        losses.result()


def retried_stages(spark) -> set[int]:
    tracker = spark.sparkContext.statusTracker()
    known_jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = (
        tracker.getStageInfo(stage) for job in known_jobs for stage in job.stageIds
    )
    return {stage.stageId for stage in stages if stage and stage.currentAttemptId > 0}


@pytest.mark.thorough
def test_every_job_gives_the_same_rows_when_shuffle_files_are_lost(
    spark, sample_dir, record_property
):
    def results() -> list[Counter]:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return list(pool.map(lambda job: row_counts(job(spark, sample_dir)), JOBS))

    ship_package(spark)
    expected = results()
    retried_before = retried_stages(spark)
    with losing_shuffle_files(spark, every_seconds=2):
        found = results()
    retried = retried_stages(spark) - retried_before
    record_property("retried_stages", len(retried))
    assert retried and all(expected)
    assert [
        job.__name__
        for job, rows, wanted in zip(JOBS, found, expected)
        if rows != wanted
    ] == []
