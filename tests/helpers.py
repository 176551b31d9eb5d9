"""Helpers for building test inputs and comparing results."""

import json
import math
import random
import sys
import tracemalloc
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.sources.folders import Folder
from tagloom.sources.schemas import TABLE_SCHEMAS

# Pickle by value: executors use SpyFolder but may not be able to import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SpyFolder(Folder):
    """A local folder that logs every file opened by a task and raises ``OSError`` for files in ``unreadable``."""

    def __init__(self, spark, path, unreadable=()):
        super().__init__(spark, path)
        self.log = Path(path, f".opened-{uuid.uuid4().hex}")
        self.unreadable = unreadable
        self.log.touch()

    def open(self, name):
        with self.log.open("a") as log_file:
            log_file.write(name + "\n")
        if name in self.unreadable:
            raise OSError("made unreadable")
        return super().open(name)

    def opened(self):
        return sorted(self.log.read_text().splitlines())


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_at(owner, name, after=False):
    """Inject a failure just before (or ``after``) a call to ``owner.name`` and assert that the block raises it."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_rows(path, table_name, rows):
    """Write rows to a Parquet file with an input table's schema. Rows are tuples, or dicts that may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` and return its path. Tables missing from ``tables`` are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_stored_tokens(data_dir):
    """Return the id and tokens of every stored post. ``str.split`` splits on the same whitespace as the library."""
    return [
        (row["id"], (row["text"] or "").split())
        for row in read_table_rows(data_dir, "stored_posts")
    ]


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def make_point_place(longitude, latitude):
    return place_of([[longitude, latitude]])


def place_of(*rings):
    return {"bounding_box": {"coordinates": list(rings)}}


def message(post_id, text="hello", **fields):
    """Build a synthetic feed message, by default an English post from Kansas."""
    return json.dumps(
        {
            "id": post_id,
            "text": text,
            "lang": "en",
            "place": make_point_place(-98.0, 38.0),
            **fields,
        }
    )


def make_topic_sentences(topics, count=600, seed=0):
    """Generate synthetic sentences, each with words from one topic surrounding that topic's hashtag."""
    rng = random.Random(seed)
    sentences = []
    for topic in rng.choices(topics, k=count):
        words = [f"{topic}{rng.randrange(6)}" for _ in range(5)]
        sentences.append([*words[:2], f"#{topic}", *words[2:]])
    return sentences


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _get_sorted_rows(df.toArrow())


@contextmanager
def work_done(spark):
    """Yield a counter populated on exit with the ``tasks``, ``rows_read`` and ``shuffled_bytes`` of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark soon evicts skipped stages from the status store. They did no work, so ignore them.
    for stage in map(
        spark._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    ):
        metrics.update(tasks=stage.numCompleteTasks(), rows_read=stage.inputRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def measure_peak_memory(func):
    """Return the peak memory, in bytes, allocated by Python and NumPy while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual, expected):
    """Assert that two tables have the same schema and rows, ignoring row order and small floating-point errors."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    assert [pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)][
        :3
    ] == []
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table):
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _get_sorted_rows(table):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: list(map(sort_key, row)))


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
