"""Test that operators return the same rows when shuffle output is lost mid-job, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from patronage.llm import queries
from patronage.llm.chat_audit import audit_conversations
from patronage.queries.retailer import table

# Spark aborts a stage after four consecutive fetch failures.
MAX_FAILURES = 3


@contextmanager
def losing_shuffles(spark, every: int):
    """Drop the shuffle output written in this context every ``every`` shuffles. Yield each loss's shuffle count."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    first_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
    losses, stop_event = [], threading.Event()

    def drop_shuffle_outputs() -> None:
        trigger_id = first_id + every - 1
        while len(losses) < MAX_FAILURES and not stop_event.wait(0.005):
            if any(
                tracker.getNumAvailableOutputs(shuffle_id)
                for shuffle_id in range(trigger_id, trigger_id + 3)
            ):
                available_ids = [
                    shuffle_id
                    for shuffle_id in range(first_id, trigger_id + 3)
                    if tracker.getNumAvailableOutputs(shuffle_id)
                ]
                for status in (
                    tracker.shuffleStatuses().get(shuffle_id)
                    for shuffle_id in available_ids
                ):
                    if status.isDefined():
                        status.get().removeOutputsOnExecutor(spark_env.executorId())
                tracker.incrementEpoch()
                losses.append(len(available_ids))
                trigger_id += every

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield losses
    finally:
        stop_event.set()
        fault_injector.join()


def chat_digests(spark, data_dir: str):
    return audit_conversations(table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "job, every",
    [
        (queries.source_mix, 4),
        (queries.balanced_shards, 1),
        (queries.near_duplicate_groups, 10),
        (chat_digests, 1),
        (queries.page_texts, 1),
        (queries.personal_data_spans, 1),
        (queries.nearest_embeddings, 2),
        (corpus_pipeline.run, 25),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job, every):
    expected = job(spark, small_dir).collect()
    with losing_shuffles(spark, every) as losses:
        actual = job(spark, small_dir).collect()
    assert losses
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
