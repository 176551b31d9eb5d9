"""Processing job: load raw capture files into the stored-posts table and the text corpora.

Files are selected from a listing, so those that are too old, sampled out or already loaded are never opened.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
)

from tagloom.operators import corpus
from tagloom.operators.batches import BatchChoice
from tagloom.operators.lookups import lookup_join
from tagloom.operators.posts import (
    deduplicate_by_id,
    clean_for_storage,
    with_clean_texts,
)
from tagloom.sources import captures, corpora, messages, text_files
from tagloom.sources.folders import Folder
from tagloom.sources.jdbc import JdbcPostStore
from tagloom.sources.listing import FileListing
from tagloom.sources.post_store import COLUMNS, PostStore
from tagloom.sources.run_record import RunRecord
from tagloom.sources.workspace import checkpoint, stage_as_parquet

logger = logging.getLogger(__name__)

Store = PostStore | JdbcPostStore


def process_captures(
    spark: SparkSession,
    capture_dir: str | Folder,
    batch_filter: BatchChoice,
    store: Store | None = None,
    corpus_dir: str | None = None,
    append: bool = False,
    record: RunRecord | None = None,
) -> DataFrame:
    """Clean the selected capture files, write them to ``store`` and two corpora in ``corpus_dir``, and return the posts.

    The files are parsed once and all three outputs come from the same rows. The job is idempotent: each output
    is overwritten, except that with ``append`` the store receives only files it has not already loaded.
    A run that finds no posts leaves all three outputs unchanged.

    A file that is even partly unreadable contributes no posts and does not fail the job. The status of every
    file is saved to ``record``, so that ``backfill`` can load the skipped and failed ones.
    """
    selected, all_files = _select_files(spark, capture_dir, batch_filter)
    cleaned, failures = _ingest_files(
        selected, "orig_text", "stored_text", "corpus_text"
    )
    if not cleaned.isEmpty():
        if store is not None:
            (store.append if append else store.replace)(
                _to_stored_rows(cleaned, "batch")
            )
        if corpus_dir is not None:
            corpora.write_corpus(
                cleaned,
                f"{corpus_dir}/{corpora.TRAINING_CORPUS}{batch_filter.label}",
                "corpus_text",
            )
            corpora.write_corpus(
                cleaned,
                f"{corpus_dir}/{corpora.READABLE_CORPUS}{batch_filter.label}",
                "orig_text",
            )
    if record is not None:
        record.save_run(all_files, failures)
    return cleaned


def append_captures(
    spark: SparkSession,
    capture_dir: str | Folder,
    batch_filter: BatchChoice,
    store: Store,
) -> None:
    """Like ``process_captures`` with ``append``, but writes no corpora, so already loaded files are never opened."""
    selected, _ = _select_files(spark, capture_dir, batch_filter)
    _load(
        selected.only(store.unloaded(captures.with_batch(selected.names()))),
        store,
        "batch",
    )


def backfill(
    spark: SparkSession, capture_dir: str | Folder, record: RunRecord, store: Store
) -> None:
    """Append the files that ``record`` lists as skipped or failed, regardless of date. No other files are opened.

    Files that are missing or still unreadable stay in the record as failed. The store's ledger is the source of truth
    for what is loaded, so an interrupted or repeated backfill never loads a file twice.
    """
    listing = captures.list_files(spark, capture_dir)
    pending = checkpoint(store.unloaded(record.pending()))
    missing = pending.join(listing.files, "file_name", "anti").select(
        "file_name", lit("No longer in the folder")
    )
    record.save_backfill(_load(listing.only(pending), store, "backfill").union(missing))


def read_selected_lines(
    spark: SparkSession, capture_dir: str | Folder, batch_filter: BatchChoice
) -> DataFrame:
    """Read the lines of the selected files, with their batch and ``reading_order``. All files must be readable."""
    selected, _ = _select_files(spark, capture_dir, batch_filter)
    return captures.with_batch(selected.read().dropna(subset="line").drop("error"))


def _select_files(
    spark: SparkSession, capture_dir: str | Folder, batch_filter: BatchChoice
) -> tuple[FileListing, DataFrame]:
    """Return the selected files, and all files with their batch and ``skip_reason``. Only sampling requires numbering."""
    listing = captures.list_files(spark, capture_dir)
    if batch_filter.step > 1:
        all_files = captures.list_batches(listing)
        selected = listing.only(all_files.where(batch_filter.skip_reason().isNull()))
    else:
        all_files = captures.with_batch(listing.names())
        selected = listing.where(
            batch_filter.is_recent(captures.to_batch_key("file_name"))
        )
    return selected, all_files.withColumn("skip_reason", batch_filter.skip_reason())


class _IngestResult(NamedTuple):
    #: ``batch_key, id, created_at`` and the requested cleaned text columns, from the fully readable files.
    posts: DataFrame
    #: ``file_name, error`` for each file that could not be read in full.
    failures: DataFrame


def _ingest_files(listing: FileListing, *text_columns: str) -> _IngestResult:
    """Read and clean the files in one pass. Errors are staged with the posts, since a second read might differ."""
    parsed = messages.with_post_fields(
        captures.with_batch(listing.read(strict=False)), "line", COLUMNS
    )
    cleaned = with_clean_texts(parsed.where("id IS NOT NULL OR error IS NOT NULL"))
    staged = stage_as_parquet(
        cleaned.select("batch_key", "id", "created_at", *text_columns, "error")
    )
    errors = staged.dropna(subset="error")
    failures = errors.groupBy("batch_key").agg(F.min("error").alias("error"))
    if errors.count():
        logger.warning("Capture files that could not be read: %d", failures.count())
        staged = lookup_join(staged, failures, ["batch_key"], "anti")
    return _IngestResult(
        staged.drop("error"),
        failures.select(captures.to_file_name("batch_key").alias("file_name"), "error"),
    )


def _load(listing: FileListing, store: Store, loaded_by: str) -> DataFrame:
    """Append the posts from the readable files to the store, and return the failures."""
    cleaned, failures = _ingest_files(listing, "stored_text")
    if not cleaned.isEmpty():
        store.append(_to_stored_rows(cleaned, loaded_by))
    return failures


def _to_stored_rows(cleaned: DataFrame, loaded_by: str) -> DataFrame:
    return cleaned.withColumnRenamed("stored_text", "text").withColumn(
        "loaded_by", lit(loaded_by)
    )


def write_batch_texts(
    spark: SparkSession, capture_dir: str, batch_filter: BatchChoice, output_dir: str
) -> None:
    """Write two text files for each selected capture file that has posts, one line per post, in the original order.

    ``<batch key>.pPtxt`` keeps the punctuation and ``<batch key>.ptxt`` is cleaned for training. Existing files
    with these names are overwritten; other files are left unchanged.
    """
    cleaned = with_clean_texts(
        messages.parse_posts(
            read_selected_lines(spark, capture_dir, batch_filter), "line", COLUMNS
        )
    )
    text_by_extension = create_map(
        lit(corpora.READABLE_ENDING),
        "orig_text",
        lit(corpora.TRAINING_ENDING),
        "corpus_text",
    )
    lines = cleaned.select(
        "batch_key", "reading_order", explode(text_by_extension).alias("ending", "line")
    )
    file_lines = lines.selectExpr(
        "batch_key || ending AS file_name", "reading_order AS line_no", "line"
    )
    text_files.write_files(file_lines, output_dir)


def build_status_report(
    spark: SparkSession, capture_dir: str | Folder, batch_filter: BatchChoice
) -> DataFrame:
    """Return each capture file's line count, post count and the status it would have in ``process_captures``.

    An unreadable file reports its ``error`` and zero lines. A selected file is ``failed`` if it is unreadable
    or has lines but no posts.
    """
    listing = captures.list_files(spark, capture_dir)
    is_readable = (count("error") == 0).cast("long")
    count_exprs = (is_readable * count("line")).alias("line_count"), (
        is_readable * count_if("is_post")
    ).alias("post_count")
    lines = listing.read(strict=False).withColumn("is_post", messages.is_post("line"))
    counts = lines.groupBy("file_name").agg(*count_exprs, F.min("error").alias("error"))
    status_sql = "CASE WHEN post_count > 0 THEN 'processed' WHEN line_count = 0 AND error IS NULL THEN 'empty' END"
    return checkpoint(
        captures.list_batches(listing, batch_filter.allow_suffix)
        .join(counts, "file_name")
        .withColumn(
            "status",
            coalesce(batch_filter.skip_reason(), expr(status_sql), lit("failed")),
        )
        .select(
            "file_name",
            "position",
            "batch_time",
            "line_count",
            "post_count",
            "error",
            "status",
        )
    )


def count_processed_files(report: DataFrame) -> int:
    """Count the files in a ``build_status_report`` result that contribute posts to the job."""
    return report.where("status = 'processed'").count()


def merge_posts(posts: DataFrame, store: Store) -> None:
    """Clean raw posts and upsert them by id, which repairs corrupt stored rows without adding duplicates."""
    store.upsert(deduplicate_by_id(clean_for_storage(posts.select(*COLUMNS))))


def merge_captures(spark: SparkSession, capture_dir: str, store: Store) -> None:
    """Upsert the posts from all capture files in a folder, as in ``merge_posts``, and mark the files as loaded."""
    posts = stage_as_parquet(
        clean_for_storage(captures.read_posts(spark, capture_dir, COLUMNS)).select(
            *COLUMNS, "batch_key"
        )
    )
    store.upsert(
        deduplicate_by_id(posts).withColumn("loaded_by", lit("merge")), captures=posts
    )


def combine_files(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    pattern: str = "*",
    names: Sequence[str] = (),
    shuffle_seed: int | None = None,
) -> str:
    """Combine the files in ``names``, or else those matching ``pattern``, into one corpus, shuffled if a seed is given."""
    name_filter = (lambda name: name.isin(list(names))) if names else None
    lines = text_files.read_lines(
        spark, input_dir, "*" if names else pattern, name_filter
    ).select("line")
    return corpora.write_corpus(
        corpus.shuffle_rows(lines, shuffle_seed), output_path, "line"
    )


def combine_batch_corpora(
    spark: SparkSession, input_dir: str, corpus_dir: str
) -> list[str]:
    """Combine the per-batch text files in ``input_dir`` into the two corpora, and return the corpus names."""
    patterns = {
        corpora.TRAINING_CORPUS: corpora.TRAINING_PATTERN,
        corpora.READABLE_CORPUS: corpora.READABLE_PATTERN,
    }
    for name, pattern in patterns.items():
        combine_files(spark, input_dir, f"{corpus_dir}/{name}", pattern)
    return list(patterns)
