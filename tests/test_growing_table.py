"""Tests for appendable tables, whose per-load cost stays constant as loads accumulate."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tagloom.sources import post_store
from tagloom.sources.folders import Folder
from tagloom.sources.growing_table import AppendableTable
from tagloom.sources.post_store import PostStore
from tagloom.sources.tables import stream_table
from tagloom.sources.versioned import ConflictError, VersionedFolder
from tagloom.streaming.capture import RollingCapture
from tests.helpers import collect_sorted_tuples
from tests.test_streaming import write_feed_messages


def test_reads_exclude_uncommitted_loads_and_overwritten_partitions(spark, tmp_path):
    def make_df(*ids):
        return spark.createDataFrame(zip(ids), "id long")

    table = AppendableTable(spark, str(tmp_path), "id long", expr("id div 10"))
    table.switch_to(table.write_load(make_df(1, 11, -21), table.current()))
    abandoned, committed, conflicting = (
        table.write_load(make_df(row_id), table.current()) for row_id in (2, 3, 4)
    )
    table.switch_to(committed)
    with pytest.raises(ConflictError):
        table.switch_to(conflicting)
    assert collect_sorted_tuples(table.read()) == [(-21, -2), (1, 0), (3, 0), (11, 1)]

    table.switch_to(
        table.write_load(make_df(5, 12), table.current(), replacing=[1, -2])
    )
    assert collect_sorted_tuples(table.read()) == [(1, 0), (3, 0), (5, 0), (12, 1)]
    assert table.current().void_loads == [abandoned.last_load, conflicting.last_load]
    unused = ["1/section=-2", "1/section=1", "2/section=0", "4/section=0"]
    assert [path.split("load=")[1] for path in table.unused_parts()] == unused
    for file in (
        file
        for path in table.unused_parts()
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    ):
        file.write_text("deliberately corrupted by the test")
    assert table.read().count() == 4


def test_finds_current_version_with_stale_hint_or_deleted_old_versions(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    for _ in range(4):
        output.switch_to(output.current())
    (tmp_path / "_versions" / ".recent").write_text("1")
    assert output.current().number == 4
    for version_file in sorted((tmp_path / "_versions").glob("*.json"))[:-1]:
        version_file.unlink()
    assert output.current().number == 4


def test_collector_commit_cost_stays_constant_after_1000_micro_batches(spark, tmp_path):
    collector = RollingCapture(spark, str(tmp_path / "captures"))
    ledger_dir = tmp_path / "captures" / "_ledger"

    def measure_commit_cost(message_no):
        write_feed_messages(tmp_path, [message_no])
        locate_patch, entries_patch = (
            mock.patch.object(
                Folder, name, autospec=True, side_effect=getattr(Folder, name)
            )
            for name in ("_locate", "entries")
        )
        collector.start(
            stream_table(spark, str(tmp_path), "feed_messages")
        ).awaitTermination()
        with locate_patch as accesses, entries_patch as listings:
            base = collector.ledger.current()
            collector.ledger.switch_to(
                collector.ledger.write_load(spark.range(0), base)
            )
        version_bytes = max(ledger_dir.glob("_versions/*.json")).stat().st_size
        return Counter(
            accesses=accesses.call_count,
            listings=listings.call_count,
            version_bytes=version_bytes,
        )

    initial_cost = measure_commit_cost(0)
    # Write the partitions directly, since running this many micro-batches through Spark would take minutes.
    for _ in range(1000):
        base = collector.ledger.current()
        partition_dir = (
            ledger_dir / base.parts[0] / f"load={base.last_load + 1}" / "section=0"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"message_no": [-base.number]}), partition_dir / "entries.parquet"
        )
        collector.ledger.switch_to(base, last_load=base.last_load + 1)
    final_cost = measure_commit_cost(1)
    assert (
        final_cost == initial_cost + Counter(version_bytes=6)
        and not final_cost["listings"]
    )
    assert collector.ledger.read().count() == 1002


def test_append_bounds_ledger_parts_and_does_not_read_stored_posts(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    with mock.patch.object(post_store, "_LEDGER_PARTS", 2), mock.patch.object(
        AppendableTable, "read", None
    ):
        for num_files in range(1, 6):
            posts = spark.range(num_files).selectExpr(
                "id", "'' AS text", "'' AS created_at", "string(id) AS batch_key"
            )
            store.append(posts)
            assert len(store.table.current().ledger) <= 2
    assert collect_sorted_tuples(store.read().select("id")) == list(zip(range(5)))
