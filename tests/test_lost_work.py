"""Tests that results are unchanged when shuffle output is repeatedly lost, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from tagloom.queries import captures, corpus, search, sentiment
from tests.helpers import collect_sorted_tuples


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the first map task's output once per new shuffle. Yield the set of affected shuffle IDs."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
                    affected_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        search.search_posts,
        corpus.shuffle_corpus,
        sentiment.classify_sentiment,
        captures.append_stored_posts,
    ],
)
def test_results_are_deterministic_under_stage_recomputation(
    spark, awkward_dir, partitioned, query
):
    expected = collect_sorted_tuples(query(spark, awkward_dir))
    with losing_shuffle_output(spark) as affected_ids:
        assert collect_sorted_tuples(query(spark, awkward_dir)) == expected
    assert affected_ids
