"""Split feed messages into capture batches and select which batches to process."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    row_number,
    when,
)

from tagloom.functions import geo, times
from tagloom.functions.columns import hash_bucket
from tagloom.operators import filters
from tagloom.operators.ranking import number_rows
from tagloom.sources import messages
from tagloom.sources.workspace import checkpoint

BATCH_SIZE = 5000

# Only the last batch of a hash bucket can be partial, so buckets are sized to make partial batches rare.
_BATCHES_PER_BUCKET = 32


def filter_english_in_boxes(
    feed: DataFrame, boxes: Sequence[geo.Box] = geo.CONTINENTAL_US
) -> DataFrame:
    """Filter the feed to English posts from any of the bounding boxes, and add the post ``id``."""
    posts = messages.parse_posts(feed, "message", ["lang", "place"])
    return filters.filter_by_bounding_boxes(
        filters.filter_by_language(posts), boxes
    ).select(*feed.columns, "id")


def english_tracking(feed: DataFrame, keyword: str) -> DataFrame:
    """Filter the feed to English posts that pass ``filters.filter_by_keyword_or_boxes``, and add the post ``id``."""
    posts = messages.parse_posts(feed, "message", ["lang", "text", "place"])
    return filters.filter_by_keyword_or_boxes(
        filters.filter_by_language(posts), keyword
    ).select(*feed.columns, "id")


def cut(kept: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Split messages into batches of ``size`` in ``message_no`` order; add 1-based ``batch_no`` and ``line_no``."""
    _validate_batch_size(size)
    # The sort samples its input first, so checkpoint to avoid parsing every message twice.
    numbered = number_rows(checkpoint(kept), [], ["message_no"], "_number")
    return numbered.selectExpr(
        *kept.columns,
        f"(_number - 1) div {size} + 1 AS batch_no",
        f"int((_number - 1) % {size} + 1) AS line_no",
    )


def assign_unordered_batches(
    kept: DataFrame, max_messages: int, size: int = BATCH_SIZE
) -> DataFrame:
    """Split messages into batches of at most ``size`` in one shuffle; add ``batch_key`` and ``line_no``.

    ``max_messages`` is an upper bound on the input row count. Messages are hashed into buckets of bounded size and
    each bucket is split independently, so the batches do not depend on the input partitioning. A batch key combines
    the minute of the batch's earliest message with its lowest ``message_no``, since one minute can fill many batches.
    The rows of each batch are contiguous and sorted in the output.
    """
    _validate_batch_size(size)
    bucketed = kept.withColumn(
        "_lane",
        hash_bucket(1 + max_messages // (size * _BATCHES_PER_BUCKET), "message_no"),
    )
    numbered = bucketed.withColumn(
        "_place",
        row_number().over(Window.partitionBy("_lane").orderBy("message_no")) - 1,
    )
    ordered_window = Window.partitionBy("_lane", "_batch").orderBy("_place")
    batch_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_time, first_no = (
        F.min(name).over(batch_window) for name in ("received_at", "message_no")
    )
    return (
        numbered.withColumn("_batch", expr(f"_place div {size}"))
        .withColumn(
            "batch_key",
            concat_ws(
                "-", times.batch_key(start_time), format_string("%019d", first_no)
            ),
        )
        .sortWithinPartitions("_lane", "_batch", "_place")
        .select(*kept.columns, "batch_key", (col("_place") % size + 1).alias("line_no"))
    )


def _validate_batch_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"A batch must hold at least one message, not {size}")


@dataclass(frozen=True)
class BatchChoice:
    """Samples every ``step``-th batch overall and keeps those from the last ``days`` days (no limit if negative)."""

    days: int = 1
    step: int = 15
    run_date: date = field(default_factory=times.today)
    #: Whether to parse a timestamp from batch keys with a suffix after the minute, such as the streaming collector's.
    allow_suffix: bool = True

    def __post_init__(self):
        if self.step < 1:
            raise ValueError(f"The sampling step must be at least 1, not {self.step}")

    @property
    def label(self) -> str:
        """Suffix for the names of outputs built from these batches, such as ``-d26``."""
        return f"-d{self.days}" if self.days >= 0 else ""

    def is_recent(self, batch_key: Column) -> Column:
        """Return whether a batch passes the date filter, using only its key."""
        if self.days < 0:
            return lit(True)
        return times.parse_batch_time(batch_key, self.allow_suffix) > times.days_before(
            self.run_date, self.days
        )

    def skip_reason(self) -> Column:
        """Return why a batch is skipped, or null. Reads ``batch_key`` and, if ``step`` is above 1, ``position``."""
        is_recent = self.is_recent(col("batch_key"))
        is_sampled = lit(self.step == 1 or col("position") % self.step == 0)
        return (
            when(is_recent.isNull(), "bad_name")
            .when(~is_recent, "too_old")
            .when(~is_sampled, "sampled_out")
        )


ALL_BATCHES = BatchChoice(days=-1, step=1)
