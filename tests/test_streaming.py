"""Check that streaming results match batch results regardless of micro-batch boundaries, interruptions and restarts."""

import os
import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partialmethod
from itertools import product
from unittest import mock

import pytest

from tagloom.limits import BATCH_BYTES
from tagloom.operators import batches, search
from tagloom.operators.batches import BatchChoice
from tagloom.queries import captures_sql, streams
from tagloom.queries import shared_sql as sql
from tagloom.queries.sentiment import load_supplied_classifier
from tagloom.sources.post_store import COLUMNS, PostStore
from tagloom.sources.schemas import TABLE_SCHEMAS
from tagloom.sources.tables import read_table, stream_table
from tagloom.sources.versioned import VersionedFolder, VersionedTable
from tagloom.streaming import capture, ingest, live_tables
from tests.helpers import (
    assert_same_table,
    message,
    get_physical_plan,
    run_sql,
    settings,
    stop_at,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)


def write_feed_messages(folder, message_numbers, text="hello :)"):
    rows = [
        (n, datetime(2015, 9, 1) + timedelta(seconds=n), message(n, text))
        for n in message_numbers
    ]
    write_rows(
        folder / "feed_messages.parquet" / f"{message_numbers[0]}.parquet",
        "feed_messages",
        rows,
    )
    return [row[2] for row in rows]


def read_capture_files(folder):
    return {
        file.name: file.read_text().splitlines()
        for file in sorted(folder.glob("USA-*.txt"))
    }


def test_streaming_capture_matches_batch_replay(spark, data_dir, either_path):
    feed_by_message_no = {
        row["message_no"]: row for row in read_table_rows(data_dir, "feed_messages")
    }
    rows = streams.capture_usa_stream(spark, data_dir).collect()
    expected = run_sql(captures_sql.CAPTURE_BATCHES, data_dir)["message_no"].to_pylist()
    assert sorted(row.message_no for row in rows) == sorted(expected)
    assert len({row.batch_key for row in rows}) == 1
    for row in rows:
        assert row.message == feed_by_message_no[row.message_no]["message"]
        assert str(row.id) in row.message
        assert (
            datetime.strptime(row.batch_key[:20], "USA-%Y-%m-%d-%H-%M")
            <= feed_by_message_no[row.message_no]["received_at"]
        )


def test_rolling_capture_restarts_without_data_loss_duplicates_or_overwrites(
    spark, tmp_path
):
    folder = tmp_path / "captures"
    collector = capture.RollingCapture(spark, str(folder))

    def run_capture():
        collector.start(
            stream_table(spark, str(tmp_path), "feed_messages"), file_size=3
        ).awaitTermination()

    sent = write_feed_messages(tmp_path, range(7))
    with stop_at(VersionedFolder, "switch_to"):
        run_capture()
    first_files = read_capture_files(folder)
    assert len(first_files) == 3
    sent += write_feed_messages(tmp_path, range(7, 11))
    with stop_at(VersionedFolder, "switch_to", after=True):
        run_capture()
    run_capture()
    assert sorted(read_capture_files(folder).values()) == sorted(
        [sent[:3], sent[3:6], sent[6:7], sent[7:10], sent[10:]]
    )
    assert first_files.items() <= read_capture_files(folder).items()
    assert collect_sorted_tuples(
        collector.read().select("message_no", "message")
    ) == list(enumerate(sent))


def test_batch_assignment_shuffles_once_and_ignores_partitioning_and_sequence_gaps(
    spark,
):
    messages_df = spark.range(-50, 950).selectExpr(
        "id << 40 AS message_no", "timestamp_ntz'2015-09-01' AS received_at"
    )
    batched_df = batches.assign_unordered_batches(messages_df, 1000, size=10)
    assert re.findall(r"Exchange (\w+)", get_physical_plan(batched_df)) == [
        "hashpartitioning"
    ]
    assert collect_sorted_tuples(
        batches.assign_unordered_batches(messages_df.repartition(5), 1000, size=10)
    ) == collect_sorted_tuples(batched_df)
    batch_sizes = Counter(row.batch_key for row in batched_df.collect())
    assert max(batch_sizes.values()) == 10 and len(batch_sizes) < 105


def test_capture_files_are_stored_once_across_batch_and_streaming_loads(
    spark, sample_dir
):
    batch_filter = BatchChoice(days=12, step=1, run_date=date(2015, 9, 12))
    with mock.patch.object(
        capture.RollingCapture,
        "start",
        partialmethod(capture.RollingCapture.start, file_size=99),
    ):
        stored_df = streams.feed_to_stored_posts(spark, sample_dir, batch_filter)
    captured_posts_sql = f"SELECT id, {sql.clean_text('text')}, created_at FROM {sql.ENGLISH_FEED} WHERE {sql.IN_CONTINENTAL_US}"
    assert_same_table(
        stored_df.select(*COLUMNS).toArrow(),
        run_sql(f"FROM stored_posts UNION ALL {captured_posts_sql}", sample_dir),
    )
    loads_df = stored_df.selectExpr(
        "left(batch_key, 20) > 'USA-2015-08-31-00-00'", "loaded_by"
    ).distinct()
    assert collect_sorted_tuples(loads_df) == [
        (False, "watch"),
        (True, "batch"),
        (None, None),
    ]
    assert stored_df.where("batch_key IS NULL").count() == len(
        read_table_rows(sample_dir, "stored_posts")
    )


def test_keyword_capture_resumes_without_exceeding_limit(spark, tmp_path):
    def run_capture(keyword="TEA"):
        feed_df = stream_table(spark, str(tmp_path), "feed_messages", files_per_batch=1)
        capture.capture_keyword(
            feed_df, str(tmp_path / f"out{keyword}.txt"), 4, keyword
        )
        return (tmp_path / f"out{keyword}.txt").read_text().splitlines()

    unmatched = write_feed_messages(tmp_path, [1], "team")
    assert run_capture() == []
    first_matches = write_feed_messages(tmp_path, [2, 3], "tea")
    assert run_capture() == first_matches
    write_feed_messages(tmp_path, [20, 21], "tea")
    late_matches = write_feed_messages(tmp_path, [10, 11, 12], "Tea")
    assert run_capture() == first_matches + late_matches[:2]
    write_feed_messages(tmp_path, [30], "tea")
    assert run_capture() == first_matches + late_matches[:2]
    assert run_capture(keyword="") == unmatched + first_matches + late_matches[:1]


@pytest.mark.parametrize("with_backlog", [False, True])
def test_keyword_capture_at_limit_keeps_lowest_message_numbers_and_skips_parsing_later_ones(
    spark, tmp_path, with_backlog
):
    for mtime_offset, message_numbers in enumerate(
        [range(10, 1010), [6000], [7000], [8000], [9000], [3]]
    ):
        write_feed_messages(tmp_path, message_numbers)
        os.utime(
            tmp_path / "feed_messages.parquet" / f"{message_numbers[0]}.parquet",
            (0, 1_500_000_000 + mtime_offset),
        )
    backlog_df = (
        read_table(spark, str(tmp_path), "feed_messages") if with_backlog else None
    )
    original_parse = batches.english_tracking
    parsed_numbers = set()

    def record_and_parse(messages, keyword):
        parsed_numbers.update(row.message_no for row in messages.collect())
        return original_parse(messages, keyword)

    with mock.patch.object(batches, "english_tracking", record_and_parse):
        feed_df = stream_table(spark, str(tmp_path), "feed_messages", files_per_batch=1)
        captured_df = capture.capture_keyword(
            feed_df, str(tmp_path / "out.txt"), 2, backlog=backlog_df
        )
    assert collect_sorted_tuples(captured_df.select("message_no")) == [(3,), (10,)]
    assert parsed_numbers == {3, 10, 11, 12, 13}
    assert VersionedFolder(
        spark, str(tmp_path / "_out.txt.state")
    ).current().last_batch == (0 if with_backlog else 5)


@pytest.fixture(scope="module")
def split_dir(awkward_dir, tmp_path_factory):
    """Return a directory with each edge-case table split round-robin across three files."""
    folder = tmp_path_factory.mktemp("split")
    for name, file_index in product(TABLE_SCHEMAS, range(3)):
        write_rows(
            folder / f"{name}.parquet" / f"{file_index}.parquet",
            name,
            read_table_rows(awkward_dir, name)[file_index::3],
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "batch_bytes"),
    [
        (streams.capture_usa_stream, 1),
        (streams.stream_process_captures, 30_000),
        (streams.stream_track_keywords, 1),
        (streams.stream_hourly_hashtags, 1),
        (streams.stream_state_sentiment, 1),
        (streams.stream_hashtag_index, 1),
        (streams.stream_cooccurrence, 1),
    ],
)
def test_micro_batches_are_bounded_and_do_not_change_the_result(
    spark, split_dir, query, batch_bytes
):
    def run_and_count_commits():
        with mock.patch.object(
            VersionedFolder, "switch_to", autospec=True, side_effect=original_switch_to
        ) as commit_spy:
            return (
                collect_sorted_tuples(query(spark, split_dir).drop("batch_key")),
                commit_spy.call_count,
            )

    original_switch_to = VersionedFolder.switch_to
    single_batch_rows, single_batch_commits = run_and_count_commits()
    with settings(spark, {BATCH_BYTES.key: batch_bytes}):
        multi_batch_rows, multi_batch_commits = run_and_count_commits()
    assert (
        multi_batch_rows == single_batch_rows
        and multi_batch_commits > single_batch_commits == 1
    )


def test_live_keyword_capture_terminates_at_limit(spark, tmp_path):
    write_feed_messages(tmp_path, range(5))
    feed_df = stream_table(spark, str(tmp_path), "feed_messages")
    captured_df = capture.capture_keyword(
        feed_df, str(tmp_path / "out.txt"), 2, trigger={"processingTime": "1 second"}
    )
    assert collect_sorted_tuples(captured_df.select("message_no")) == [(0,), (1,)]
    assert not spark.streams.active


def test_each_capture_file_is_ingested_once(spark, tmp_path):
    folder = tmp_path / "captures"
    store = PostStore(spark, str(tmp_path / "store"))
    folder.mkdir()

    def run_ingest():
        ingest.ingest_captures(
            spark, str(folder), store, files_per_batch=2
        ).awaitTermination()
        return collect_sorted_tuples(store.read().select("id", "text"))

    # The second synthetic message is deliberately truncated.
    (folder / "USA-a.txt").write_text(message(1, "Hi!") + "\n" + message(2)[:9])
    (folder / "USA-empty.txt").touch()
    (folder / "USA-b.txt.tmp").write_text(message(3))
    for after_commit in (False, True):
        with stop_at(VersionedFolder, "switch_to", after_commit):
            run_ingest()
    assert run_ingest() == [(1, "hi ! ")]
    (folder / "USA-b.txt").write_text(message(1, "Hi!"))
    os.utime(folder / "USA-b.txt", (0, datetime(2015, 9, 1).timestamp()))
    assert run_ingest() == [(1, "hi ! "), (1, "hi ! ")]


def requested(spark, data_dir):
    return [search.distinct_request_terms(read_table(spark, data_dir, "requests"))]


def centroids_and_classifier(spark, data_dir):
    return [
        read_table(spark, data_dir, "state_centroids"),
        load_supplied_classifier(spark, data_dir),
    ]


@pytest.mark.parametrize(
    ("make", "source", "arguments"),
    [
        (live_tables.keyword_counts, "feed_messages", requested),
        (live_tables.hourly_hashtags, "posts", None),
        (live_tables.state_sentiment, "posts", centroids_and_classifier),
        (live_tables.short_index, "stored_posts", None),
        (live_tables.cooccurrence_counts, "stored_posts", requested),
    ],
)
def test_live_table_matches_full_batch_aggregation(
    spark, tmp_path, awkward_dir, make, source, arguments
):
    live_table = make(
        spark,
        str(tmp_path / "live"),
        *(arguments(spark, awkward_dir) if arguments else ()),
    )
    live_table, rows = replace(live_table, max_parts=2), read_table_rows(
        awkward_dir, source
    )

    def write_files_and_catch_up(*file_indices):
        for file_index in file_indices:
            write_rows(
                tmp_path / f"{source}.parquet" / f"{file_index}.parquet",
                source,
                rows[file_index::4],
            )
        return collect_sorted_tuples(
            live_table.catch_up(
                stream_table(spark, str(tmp_path), source, files_per_batch=1)
            )
        )

    with stop_at(VersionedTable, "commit", after=True):
        write_files_and_catch_up(0, 1)
    assert write_files_and_catch_up(2, 3) == collect_sorted_tuples(
        live_table.aggregate(read_table(spark, awkward_dir, source))
    )
    assert live_table.table.current().last_batch == 3
    assert len(live_table.table.current().parts) == 2
