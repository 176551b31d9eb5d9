"""Tests for capture file selection, unreadable file handling and backfill in the processing job."""

from datetime import date

import pytest

from tagloom import cli
from tagloom.operators.batches import ALL_BATCHES, BatchChoice
from tagloom.plans import processing
from tagloom.sources import corpora
from tagloom.sources.post_store import PostStore
from tagloom.sources.run_record import RunRecord
from tests.helpers import SpyFolder, message, stop_at, collect_sorted_tuples

BATCH_CHOICE = BatchChoice(days=1, step=2, run_date=date(2024, 1, 31))
FILE_NAMES = [
    "USA-2024-01-01-00-00.txt",
    *(f"USA-2024-01-31-00-0{minute}.txt" for minute in range(1, 9)),
    "USA-undated.txt",
]
CONTINUATION_FILE = f"continued/{FILE_NAMES[6]}"
UNREADABLE_FILES = [FILE_NAMES[1], FILE_NAMES[4], CONTINUATION_FILE]
ALL_IDS = [0, 1, 2, 3, 4, 5, 6, 7, 9, 60]


@pytest.fixture
def captures(tmp_path):
    """Write one post per file (id = file index). The ninth file is empty and the seventh has a continuation file."""
    (tmp_path / "captures" / "continued").mkdir(parents=True)
    for position, name in enumerate(FILE_NAMES):
        (tmp_path / "captures" / name).write_text(
            message(position) if position != 8 else ""
        )
    (tmp_path / "captures" / CONTINUATION_FILE).write_text(message(60))
    return tmp_path / "captures"


@pytest.fixture
def record(spark, tmp_path):
    return RunRecord(spark, str(tmp_path / "record"))


@pytest.fixture
def store(spark, tmp_path):
    return PostStore(spark, str(tmp_path / "store"))


def ids(store):
    return sorted(row.id for row in store.read().collect())


@pytest.mark.parametrize("kind", ["store", "database"])
def test_each_run_opens_only_required_files(
    spark, request, tmp_path, captures, record, kind
):
    store = request.getfixturevalue(kind)
    faulty_folder = SpyFolder(spark, captures, UNREADABLE_FILES)
    processing.process_captures(
        spark, faulty_folder, BATCH_CHOICE, store, str(tmp_path), record=record
    )
    assert faulty_folder.opened() == [*FILE_NAMES[2:9:2], CONTINUATION_FILE]
    assert (
        ids(store) == [2]
        and corpora.read_corpus(spark, f"{tmp_path}/USAcombined-d1").count() == 1
    )
    daily_statuses = [
        {2: "processed", 4: "failed", 6: "failed", 8: "processed"}.get(n, "skipped")
        for n in range(10)
    ]
    rows = collect_sorted_tuples(record.read().drop("batch_key"))
    assert [row[:3] for row in rows] == list(
        zip(FILE_NAMES, daily_statuses, daily_statuses)
    )
    assert [rows[n][3] for n in (0, 1, 2, 4, 9)] == [
        "too_old",
        "sampled_out",
        None,
        "made unreadable",
        "bad_name",
    ]

    for expected in (
        [*FILE_NAMES[:2], *FILE_NAMES[3:8], FILE_NAMES[9], CONTINUATION_FILE],
        [],
    ):
        healthy_folder = SpyFolder(spark, captures)
        processing.backfill(spark, healthy_folder, record, store)
        assert (healthy_folder.opened(), ids(store)) == (expected, ALL_IDS)
    assert [row[2:] for row in collect_sorted_tuples(record.read())] == [
        (status, "processed", None) for status in daily_statuses
    ]


def test_interrupted_backfill_is_idempotent_and_persistent_failures_stay_pending(
    spark, captures, record, store
):
    processing.process_captures(
        spark, str(captures), BATCH_CHOICE, store, record=record
    )
    (captures / FILE_NAMES[0]).unlink()
    with stop_at(RunRecord, "save_backfill"):
        processing.backfill(
            spark,
            SpyFolder(spark, captures, [FILE_NAMES[1], FILE_NAMES[3]]),
            record,
            store,
        )
    faulty_folder = SpyFolder(spark, captures, [FILE_NAMES[1]])
    processing.backfill(spark, faulty_folder, record, store)
    assert (faulty_folder.opened(), ids(store)) == (
        [FILE_NAMES[1], FILE_NAMES[3]],
        ALL_IDS[2:],
    )
    expected_failures = [
        (FILE_NAMES[0], "failed", "No longer in the folder"),
        (FILE_NAMES[1], "failed", "made unreadable"),
    ]
    assert (
        collect_sorted_tuples(record.pending().select("file_name", "status", "reason"))
        == expected_failures
    )


def test_append_skips_loaded_files_and_retries_failed_files(spark, captures, store):
    processing.append_captures(
        spark, SpyFolder(spark, captures, [CONTINUATION_FILE]), ALL_BATCHES, store
    )
    healthy_folder = SpyFolder(spark, captures)
    processing.append_captures(spark, healthy_folder, ALL_BATCHES, store)
    assert (healthy_folder.opened(), ids(store)) == (
        [FILE_NAMES[6], FILE_NAMES[8], CONTINUATION_FILE],
        ALL_IDS,
    )


def test_status_report_tolerates_unreadable_files_and_marks_selected_ones_failed(
    spark, captures
):
    report = processing.build_status_report(
        spark, SpyFolder(spark, captures, UNREADABLE_FILES), BATCH_CHOICE
    )
    unreadable = report.where("error IS NOT NULL").select(
        "position", "line_count", "post_count", "status"
    )
    assert collect_sorted_tuples(unreadable) == [
        (1, 0, 0, "sampled_out"),
        (4, 0, 0, "failed"),
        (6, 0, 0, "failed"),
    ]
    assert (report.count(), processing.count_processed_files(report)) == (10, 1)


def test_backfill_command_requires_recorded_run(
    spark, tmp_path, captures, store, capsys
):
    path_args = f"--captures {captures} --store {tmp_path}/store --record {tmp_path}/record".split()
    with pytest.raises(FileNotFoundError, match="No run has been recorded"):
        cli.main(["backfill", *path_args])
    cli.main(["process", *path_args])
    cli.main(["backfill", *path_args])
    assert ids(store) == ALL_IDS and "Files still missing: 0" in capsys.readouterr().out
