"""Capture posts from the live feed, a stream of ``message_no, received_at, message``."""

import posixpath
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions import geo
from tagloom.functions.emoticons import SMILEY
from tagloom.operators import batches
from tagloom.sources import captures, text_files
from tagloom.sources.folders import Folder
from tagloom.sources.growing_table import AppendableTable
from tagloom.sources.versioned import VersionedTable
from tagloom.sources.workspace import checkpoint
from tagloom.streaming.sinks import AVAILABLE_NOW, Trigger, write_exactly_once

KEYWORD_CAPTURE_SIZE = 75

# Increasing fractions of the input, starting at its lowest message number, that are scanned for matches.
_SCAN_FRACTIONS = (1 / 4096, 1 / 256, 1 / 16)


class RollingCapture:
    """Write raw English posts within a set of bounding boxes to a folder, in files of bounded size.

    Writes are idempotent: the output files depend only on the micro-batch's messages, so a batch replayed
    after a restart writes the same files and no data is lost, duplicated or overwritten with different content.
    Each micro-batch appends one partition to the ledger of captured messages without reading earlier ones, so
    the cost per batch stays constant as the ledger grows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        schema = "message_no bigint, id bigint, batch_key string, line_no int"
        self.ledger = AppendableTable(spark, self.folder / "_ledger", schema)

    def start(
        self,
        feed: DataFrame,
        file_size: int = batches.BATCH_SIZE,
        boxes: Sequence[geo.Box] = geo.CONTINENTAL_US,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the capture query, resuming from this folder's checkpoint."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            base_version = self.ledger.current()
            posts_df = batches.assign_unordered_batches(
                batches.filter_english_in_boxes(batch_df, boxes),
                batch_df.count(),
                file_size,
            )
            lines_df = posts_df.withColumns(
                {
                    "file_name": captures.to_file_name("batch_key"),
                    "line": col("message"),
                }
            )
            entries_df = text_files.write_sorted_lines(
                lines_df, self.folder.uri, ["message_no", "id", "batch_key", "line_no"]
            )
            self.ledger.switch_to(
                self.ledger.write_load(entries_df, base_version), last_batch=batch_id
            )

        return write_exactly_once(feed, self.ledger, write_batch, trigger)

    def read(self) -> DataFrame:
        """Return ``message_no, id, message, batch_key`` for all captured posts, reading messages from the files."""
        lines_df = captures.with_batch(
            text_files.read_numbered_lines(
                self.spark, self.folder.uri, captures.PATTERN
            )
        )
        joined_df = lines_df.join(self.ledger.read(), ["batch_key", "line_no"])
        return joined_df.select(
            "message_no", "id", col("line").alias("message"), "batch_key"
        )


def capture_keyword(
    feed: DataFrame,
    path: str,
    max_posts: int = KEYWORD_CAPTURE_SIZE,
    keyword: str = SMILEY,
    trigger: Trigger = AVAILABLE_NOW,
    backlog: DataFrame | None = None,
) -> DataFrame:
    """Write the first ``max_posts`` English posts that contain the keyword or come from the Bay Area to one file.

    An empty keyword matches any English post. Returns ``message_no, id, message`` once ``max_posts`` is reached
    or, with ``AVAILABLE_NOW``, once all available data is processed. Calling it again resumes filling the file.

    Pending files may arrive out of order. If ``backlog`` provides them as a table, a full capture checks it for
    lower message numbers, which is fast thanks to file statistics, and then stops. Otherwise ``AVAILABLE_NOW``
    runs to the end of the feed, but only parses messages that could replace one already captured.
    """
    folder, file_name = posixpath.split(Folder(feed.sparkSession, path).uri)
    state_table = VersionedTable(
        feed.sparkSession,
        f"{folder}/_{file_name}.state",
        "message_no bigint, id bigint, message string",
    )
    stop_when_full = backlog is not None or trigger != AVAILABLE_NOW
    finished = threading.Event()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if finished.is_set():
            return
        base_version = state_table.current()
        earliest_df = _get_earliest_matches(
            state_table.read(base_version.parts), batch_df, max_posts, keyword
        )
        is_full = _get_cutoff_if_full(earliest_df, max_posts) is not None
        if is_full and backlog is not None:
            earliest_df = _get_earliest_matches(
                earliest_df, backlog, max_posts, keyword
            )
        state_table.commit(earliest_df, base_version, last_batch=batch_id)
        if is_full and stop_when_full:
            finished.set()

    if max_posts > 0 and not (
        stop_when_full
        and _get_cutoff_if_full(state_table.read(), max_posts) is not None
    ):
        query = write_exactly_once(feed, state_table, merge_batch, trigger)
        while not query.awaitTermination(0.05):
            if finished.is_set():
                query.stop()
    text_files.write_file(
        state_table.read().selectExpr("message_no AS line_no", "message AS line"), path
    )
    return state_table.read()


def _get_earliest_matches(
    captured_df: DataFrame, messages_df: DataFrame, max_posts: int, keyword: str
) -> DataFrame:
    """Return the first ``max_posts`` rows of the union of ``captured_df`` and the matches in ``messages_df``.

    Messages are parsed in progressively larger ranges, starting at the lowest message number. The scan stops
    as soon as no remaining message could be part of the result.
    """
    message_no = col("message_no")
    agg_exprs = (
        F.count("*"),
        F.min(message_no),
        F.max(message_no),
        percentile_approx(message_no, _SCAN_FRACTIONS),
    )
    count, lower_bound, max_message_no, quantiles = messages_df.agg(*agg_exprs).first()
    if not count:
        return captured_df
    for boundary in sorted(
        {
            max_message_no,
            *(
                quantile
                for quantile, fraction in zip(quantiles, _SCAN_FRACTIONS)
                if fraction * count >= max_posts
            ),
        }
    ):
        cutoff = _get_cutoff_if_full(captured_df, max_posts)
        upper_bound = boundary if cutoff is None else min(boundary, cutoff - 1)
        if upper_bound < lower_bound:
            break
        matches_df = batches.english_tracking(
            messages_df.where(message_no.between(lower_bound, upper_bound)), keyword
        )
        combined_df = captured_df.union(
            matches_df.select(*captured_df.columns)
            .orderBy("message_no")
            .limit(max_posts)
        ).distinct()
        captured_df = checkpoint(combined_df.orderBy("message_no").limit(max_posts))
        lower_bound = upper_bound + 1
    return captured_df


def _get_cutoff_if_full(captured_df: DataFrame, max_posts: int) -> int | None:
    """Return the highest message number if the capture has at least ``max_posts`` rows, otherwise ``None``."""
    return captured_df.agg(
        when(F.count("*") >= max_posts, F.max("message_no"))
    ).first()[0]
