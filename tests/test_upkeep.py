"""Tests for pruning stored posts and their hashtag indexes."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col
from tagloom.operators import corpus
from tagloom.plans import upkeep
from tagloom.sources import messages, schemas
from tagloom.sources.post_store import PostStore, RowFilter
from tests.helpers import message, collect_sorted_tuples, work_done

RUN_DATE = date(2015, 9, 12)
CUTOFF = "Mon Aug 17 00:00:00 +0000 2015"
JUST_AFTER = "Mon Aug 17 00:00:01 +0900 2015"
RETAINED_POSTS = [
    *((n, f"#hot post {n}", JUST_AFTER) for n in range(20, 25)),
    *[(1, "#twin #hot #hot", JUST_AFTER)] * 2,
    (2, "#few left", "unreadable"),
    (3, None, None),
    *((2**60 + n, "#untouched", JUST_AFTER) for n in range(4)),
]
EXPIRED_POSTS = [
    (1, "#twin #hot #hot", CUTOFF),
    (4, "#few #gone", CUTOFF),
    *((n, "#hot", CUTOFF) for n in range(100, 160)),
]
DELETED_POSTS = [(5, "#few #secret", JUST_AFTER), (5, "#secret", None)]


def make_delete_notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id, "user_id": 2}}})


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(
        zip(
            [
                make_delete_notice(5),
                make_delete_notice(5),
                make_delete_notice(999),
                message(20),
            ]
        ),
        "message string",
    )


@pytest.fixture
def store(spark, tmp_path):
    store = PostStore(spark, str(tmp_path / "store"))
    store.replace(
        spark.createDataFrame(
            RETAINED_POSTS + EXPIRED_POSTS + DELETED_POSTS, schemas.STORED_POST_SCHEMA
        )
    )
    return store


def test_extract_deleted_ids_requires_well_formed_notice_with_integer_id(spark):
    # Synthetic messages; all but the first three are deliberately malformed or have the wrong type.
    lines = [
        make_delete_notice(2**62 + 1),
        make_delete_notice(2).replace("delete", "\\u0064elete"),
        '{"id":"x",' + make_delete_notice(3)[1:],
    ]
    lines += [
        make_delete_notice("4"),
        make_delete_notice(5.0),
        make_delete_notice(None),
        make_delete_notice(2**70),
        make_delete_notice([6]),
        make_delete_notice(7)[:-1],
        make_delete_notice(8) + "}",
    ]
    lines += [
        f"[{make_delete_notice(9)}]",
        '{"delete":10}',
        '{"delete":{"id":11}}',
        message(12, make_delete_notice(12)),
    ]
    deleted_ids_df = messages.extract_deleted_ids(
        spark.createDataFrame(zip(lines), "line string"), "line"
    )
    assert collect_sorted_tuples(deleted_ids_df) == [(2,), (3,), (2**62 + 1,)]


def test_prune_scans_table_at_most_twice(spark, tmp_path, feed):
    rows = (
        [(n, "#hot", JUST_AFTER) for n in range(1000, 3000)]
        + EXPIRED_POSTS
        + DELETED_POSTS
    )
    store = PostStore(spark, str(tmp_path / "store"))
    prune_filter = upkeep.select_expired_or_deleted(feed, RUN_DATE)
    store.replace(spark.createDataFrame(rows, schemas.STORED_POST_SCHEMA))
    with work_done(spark) as metrics:
        upkeep.prune(store, prune_filter)
    assert store.read().count() == 2000
    assert metrics["rows_read"] < 2.5 * len(rows)


def test_row_filter_returns_each_row_once_with_null_and_duplicate_ids(
    spark, either_path
):
    matched_rows = [(1, "new"), (1, "new"), (1, "old"), (2, "old"), (None, "old")]
    unmatched_rows = [(2, None), (None, "new")]
    posts_df = spark.createDataFrame(
        matched_rows + unmatched_rows, "id long, text string"
    )
    ids_df = spark.createDataFrame([(1,), (1,), (9,), (None,)], "id long")
    row_filter = RowFilter(ids_df, col("text") == "old")
    assert (
        collect_sorted_tuples(row_filter.within(posts_df)),
        collect_sorted_tuples(row_filter.outside(posts_df)),
    ) == (matched_rows, unmatched_rows)
    assert collect_sorted_tuples(RowFilter(ids_df).within(posts_df)) == matched_rows[:3]
