"""Tests for file and store round trips, and for the state left by interrupted writes."""

import string
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit
from tagloom.plans import processing, training_sets
from tagloom.sources import corpora, messages, schemas, text_files, workspace
from tagloom.sources.folders import Folder
from tagloom.sources.jdbc import JdbcPostStore
from tagloom.sources.listing import FileListing
from tagloom.sources.post_store import PostStore
from tagloom.sources.versioned import ConflictError, VersionedFolder
from tests.helpers import settings, stop_at, collect_sorted_tuples


def make_stored_posts_df(spark, *rows, batch_key=None):
    df = spark.createDataFrame(
        [(post_id, text, None) for post_id, text in rows], schemas.STORED_POST_SCHEMA
    )
    return df.withColumn("batch_key", lit(batch_key)) if batch_key else df


def collect_store_rows(store):
    return collect_sorted_tuples(store.read().select("id", "text"))


def get_input_files(store):
    return {file for file, in store.read().select(input_file_name()).collect()}


def test_unpack_archive_restores_exact_files(spark, tmp_path):
    folder = tmp_path / "with space %41"
    rows = [
        ("a.txt", 3, " é "),
        ("a.txt", 1, ""),
        ("a.txt", 2, None),
        ("empty.txt", 0, None),
        ("b +%20.txt", 1, "x"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        text_files.unpack_archive(
            spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["capture_lines"]),
            str(folder),
        )
    expected = {"a.txt": "\n é \n", "b +%20.txt": "x\n", "empty.txt": ""}
    assert {file.name: file.read_text("utf-8") for file in folder.iterdir()} == expected
    assert collect_sorted_tuples(FileListing.of(spark, str(folder)).names()) == sorted(
        zip(expected)
    )
    assert collect_sorted_tuples(
        text_files.read_lines(spark, str(folder), "*", lambda name: name > "b")
    ) == [("b +%20.txt", "x")]
    numbered_lines = [("a.txt", 1, ""), ("a.txt", 2, " é "), ("b +%20.txt", 1, "x")]
    assert (
        collect_sorted_tuples(text_files.read_numbered_lines(spark, str(folder)))
        == numbered_lines
    )


def test_read_lines_does_not_open_filtered_out_files(spark, tmp_path):
    (tmp_path / "good.txt").write_text("fine\n")
    # Synthetic and deliberately corrupt: reading this file would fail the job.
    (tmp_path / "bad.txt.gz").write_text("not compressed")
    lines_df = text_files.read_lines(
        spark, str(tmp_path), is_wanted=lambda name: name == "good.txt"
    )
    assert collect_sorted_tuples(lines_df) == [("good.txt", "fine")]


def test_combine_files_prefers_names_over_pattern_and_overwrites_output(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name in ("a.ptxt", "b.ptxt", "c.other"):
        (tmp_path / "in" / name).write_text(f"{name} \n\n")
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    processing.combine_files(spark, source, output, "*.ptxt")
    assert collect_sorted_tuples(
        corpora.read_corpus(spark, output).select("tokens")
    ) == [([],), ([],), (["a.ptxt"],), (["b.ptxt"],)]
    processing.combine_files(spark, source, output, "*.ptxt", names=["c.other"])
    assert collect_sorted_tuples(corpora.read_corpus(spark, output).select("line")) == [
        ("",),
        ("c.other ",),
    ]


def test_overwrite_is_atomic_and_deletes_no_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    first_part = corpora.write_corpus(
        make_stored_posts_df(spark, (1, "old")), str(tmp_path)
    )
    with stop_at(Folder, "write"):
        corpora.write_corpus(make_stored_posts_df(spark, (1, "lost")), str(tmp_path))
    assert collect_sorted_tuples(
        corpora.read_corpus(spark, str(tmp_path)).select("line")
    ) == [("old",)]
    corpora.write_corpus(make_stored_posts_df(spark, (1, "new")), str(tmp_path))
    assert collect_sorted_tuples(
        corpora.read_corpus(spark, str(tmp_path)).select("line")
    ) == [("new",)]
    assert collect_sorted_tuples(
        corpora.read_corpus(spark, str(tmp_path / "notes.txt")).select("line")
    ) == [("someone else's file",)]
    unused_parts = VersionedFolder(spark, str(tmp_path)).unused_parts()
    assert len(unused_parts) == 2 and first_part in unused_parts


def test_type_mismatch_yields_null_field_without_dropping_message(spark):
    # Synthetic messages; the last three are deliberately malformed.
    lines = ['{"id":1,"retweeted":"no","place":7,"lang":"en"}', '{"id":"2"}']
    lines += ['{"id":3,}', '{"id":4,"a":b}', '{"id":"5"}]']
    lines_df = spark.createDataFrame(zip(lines), "line string")
    parsed_df = messages.parse_objects(lines_df, "line").select(
        "id", "retweeted", "lang"
    )
    assert collect_sorted_tuples(parsed_df) == [(1, None, "en"), (None, None, None)]
    assert collect_sorted_tuples(
        messages.parse_posts(lines_df, "line", ["place"]).select("id")
    ) == [(1,)]


def test_parse_objects_rejects_messages_that_escape_json_wrapper(spark):
    # Synthetic messages; all but the last two are deliberately malformed.
    lines = [
        '{"id":1},"x":2',
        '{"id":2},"post":{"id":3}',
        'null,"post":{"id":11}',
        '{"id":4},{"id":5}',
        '[{"id":6}]',
    ]
    lines += [
        '{"id":7},{"seal":0}]}',
        '{}],"items":[{"seal":0},{"id":8}',
        '{"id":9}],"x":[1',
        "",
        "null",
    ]
    lines += [' {"id":20,"seal":"own","items":[]} ', '{"id":21}']
    parsed_df = messages.parse_objects(
        spark.createDataFrame(zip(lines), "line string"), "line"
    )
    assert collect_sorted_tuples(parsed_df.select("id")) == [(20,), (21,)]


def test_corpus_has_one_line_per_post(spark, tmp_path):
    corpora.write_corpus(
        make_stored_posts_df(spark, (1, "two\nlines"), (2, None)), str(tmp_path)
    )
    assert collect_sorted_tuples(
        corpora.read_corpus(spark, str(tmp_path)).select("line")
    ) == [("",), ("two lines",)]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (corpora.write_training_csv, corpora.read_training_csv),
        (corpora.write_training_json, corpora.read_training_json),
    ],
)
def test_training_set_export_round_trips(spark, tmp_path, write, read):
    texts = [
        "",
        '"',
        '""',
        '"a" b',
        'a "b',
        "back\\",
        '\\"',
        "#tag",
        "null",
        "\\N",
        "a\x00b",
        "\x01",
        "\x00",
    ]
    examples_df = spark.createDataFrame(
        [(text, "pos") for text in [*texts, "x" * 100_000]], "text string, label string"
    )
    write(examples_df.limit(1), str(tmp_path))
    write(examples_df, str(tmp_path))
    assert collect_sorted_tuples(read(spark, str(tmp_path))) == collect_sorted_tuples(
        examples_df
    )


def test_export_shuffles_csv_by_default_and_json_only_with_seed(spark, tmp_path):
    labelled_df = spark.range(100, 200, numPartitions=1).selectExpr(
        "string(id) AS text", "'pos' AS sent_lab"
    )

    def export_and_read_lines(export, name, *seed):
        export(labelled_df, str(tmp_path / name), *seed)
        return [
            line
            for file in sorted((tmp_path / name).glob("*/part-*"))
            for line in file.read_text().splitlines()
        ]

    csv_lines = export_and_read_lines(training_sets.export_csv, "csv")
    json_lines = export_and_read_lines(training_sets.export_json, "plain")
    shuffled_lines = export_and_read_lines(training_sets.export_json, "shuffled", 1)
    assert csv_lines != sorted(csv_lines) == [f"{n},pos" for n in range(100, 200)]
    assert (
        shuffled_lines
        != sorted(shuffled_lines)
        == json_lines
        == [f'{{"text":"{n}","label":"pos"}}' for n in range(100, 200)]
    )


def test_append_skips_loaded_batches_and_preserves_existing_files(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    assert collect_store_rows(store) == []
    store.replace(make_stored_posts_df(spark, (1, "old"), (1, "old")))
    original_files = set(store.read().inputFiles())
    first_df = make_stored_posts_df(spark, (1, "a"), batch_key="a")
    store.append(first_df)
    store.append(first_df.union(make_stored_posts_df(spark, (2, "b"), batch_key="b")))
    assert collect_store_rows(store) == [(1, "a"), (1, "old"), (1, "old"), (2, "b")]
    assert original_files <= set(store.read().inputFiles())
    store.compact()
    store.append(first_df)
    assert (len(store.read().inputFiles()), store.read().count()) == (1, 4)


def test_upsert_is_idempotent_and_rewrites_only_affected_id_ranges(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    store.upsert(make_stored_posts_df(spark, (2**60, "untouched")))
    unaffected_files = get_input_files(store)
    store.append(
        make_stored_posts_df(
            spark, (1, None), (1, "copy"), (2, "stays"), (2, "stays")
        ).coalesce(1)
    )
    for _ in range(2):
        store.upsert(make_stored_posts_df(spark, (1, "repaired"), (3, "added")))
        assert collect_store_rows(store) == [
            (1, "repaired"),
            (2, "stays"),
            (2, "stays"),
            (3, "added"),
            (2**60, "untouched"),
        ]
    assert unaffected_files < get_input_files(store)
    assert len(store.table.unused_parts()) == 2


def test_single_id_upsert_rewrites_one_file_of_large_load(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    id_step = 2**48 // 10 + 1
    ids_df = spark.range(0, 40 * id_step, id_step, numPartitions=4)
    store.replace(
        ids_df.selectExpr("id", "'old' AS text", "string(NULL) AS created_at")
    )
    original_files = get_input_files(store)
    for index, unchanged_file_count in ((5, 3), (6, 3), (35, 2)):
        store.upsert(make_stored_posts_df(spark, (index * id_step, "new")))
        assert len(original_files & get_input_files(store)) == unchanged_file_count
    assert collect_store_rows(store) == [
        (index * id_step, "new" if index in (5, 6, 35) else "old")
        for index in range(40)
    ]


@pytest.mark.parametrize(
    "change", [PostStore.replace, PostStore.append, PostStore.upsert]
)
def test_interrupted_write_leaves_store_unchanged_and_succeeds_on_retry(
    spark, tmp_path, change
):
    store = PostStore(spark, str(tmp_path))
    store.replace(make_stored_posts_df(spark, (1, "old")))
    with stop_at(VersionedFolder, "switch_to"):
        change(store, make_stored_posts_df(spark, (2, "new"), batch_key="b"))
    assert collect_store_rows(store) == [(1, "old")]
    change(store, make_stored_posts_df(spark, (2, "new"), batch_key="b"))
    assert collect_store_rows(store) == (
        [(2, "new")] if change is PostStore.replace else [(1, "old"), (2, "new")]
    )


@pytest.mark.parametrize(
    "change", [PostStore.replace, PostStore.append, PostStore.upsert]
)
def test_write_raises_conflict_when_concurrent_writer_commits_first(
    spark, tmp_path, change
):
    store, concurrent_store = (PostStore(spark, str(tmp_path)) for _ in range(2))
    original_write_load = store.table.write_load

    def write_after_concurrent_commit(*args):
        concurrent_store.append(make_stored_posts_df(spark, (1, "rival")))
        return original_write_load(*args)

    with mock.patch.object(
        store.table, "write_load", write_after_concurrent_commit
    ), pytest.raises(ConflictError):
        change(store, make_stored_posts_df(spark, (2, "late")))
    assert collect_store_rows(store) == [(1, "rival")]


def test_jdbc_load_tolerates_duplicate_task_attempts_and_interruption(spark, database):
    original_upload = JdbcPostStore._upload
    retried_tables = []

    def duplicate_first_upload(store, df, table):
        original_upload(store, df, table)
        if not retried_tables and not df.isEmpty():
            retried_tables.append(table)
            original_upload(store, df, table)

    with mock.patch.object(JdbcPostStore, "_upload", duplicate_first_upload):
        database.append(make_stored_posts_df(spark, (1, "once")))
    assert retried_tables and collect_store_rows(database) == [(1, "once")]
    with stop_at(JdbcPostStore, "_ask"):
        database.replace(make_stored_posts_df(spark, (2, "never")))
    assert collect_store_rows(database) == [(1, "once")]


def test_jdbc_load_commits_batch_and_ledger_entry_atomically_and_exactly_once(
    spark, database
):
    first_df, second_df = (
        make_stored_posts_df(spark, (1, key), (1, key), batch_key=key) for key in "ab"
    )
    original_transact = JdbcPostStore._transact

    def fail_before_commit(store, *statements):
        original_transact(
            store, *statements, *["stopped by the test"] * (len(statements) > 1)
        )

    database.append(first_df)
    with mock.patch.object(
        JdbcPostStore, "_transact", fail_before_commit
    ), pytest.raises(Exception, match="stopped"):
        database.append(second_df)
    assert collect_store_rows(database) == [(1, "a")] * 2
    database.append(first_df.union(second_df))
    assert collect_store_rows(database) == [(1, "a")] * 2 + [(1, "b")] * 2
    database.replace(second_df)
    assert (
        collect_sorted_tuples(
            database.unloaded(first_df.union(second_df)).select("text")
        )
        == [("a",)] * 2
    )


def test_concurrent_jdbc_loads_of_same_batch_commit_only_once(spark, database):
    posts_df = make_stored_posts_df(spark, (1, "once"), batch_key="a")
    original_load = JdbcPostStore._load

    def load_after_concurrent_commit(store, df):
        original_load(store, posts_df)
        original_load(store, df)

    with mock.patch.object(
        JdbcPostStore, "_load", load_after_concurrent_commit
    ), pytest.raises(ConflictError):
        database.append(posts_df)
    assert collect_store_rows(database) == [(1, "once")]


def test_intermediate_results_are_staged_in_shared_folder(spark):
    [file] = workspace.stage_as_parquet(spark.range(1, numPartitions=1)).inputFiles()
    assert Folder(spark, file).uri.startswith(
        Folder(spark, workspace.get_shared_folder(spark)).uri
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
