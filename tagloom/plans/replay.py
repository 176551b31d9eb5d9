"""Replay an archived feed into fixed-size capture files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, format_string, when

from tagloom.functions import geo, times
from tagloom.operators import batches
from tagloom.operators.lookups import lookup_join
from tagloom.sources import captures, text_files
from tagloom.sources.workspace import checkpoint


def replay_feed(
    feed: DataFrame,
    output_dir: str,
    batch_size: int = batches.BATCH_SIZE,
    boxes: Sequence[geo.Box] = geo.CONTINENTAL_US,
) -> DataFrame:
    """Write the English posts within the bounding boxes to capture files, ``batch_size`` posts per file.

    Each file is named after its ``batch_key``, the minute of its first message. Later batches that start in the
    same minute get their batch number as a suffix. Returns ``message_no, batch_no, line_no, batch_key``.
    """
    lines = batches.cut(batches.filter_english_in_boxes(feed, boxes), batch_size)
    batch_keys = checkpoint(
        lines.where("line_no = 1").select(
            "batch_no", times.batch_key("received_at").alias("batch_key")
        )
    )
    first_batch_per_key = batch_keys.groupBy("batch_key").agg(
        F.min("batch_no").alias("owner")
    )
    suffix = when(expr("batch_no != owner"), format_string("%09d", "batch_no"))
    file_names = batch_keys.join(first_batch_per_key, "batch_key").select(
        "batch_no",
        "batch_key",
        captures.to_file_name(concat_ws("-", "batch_key", suffix)).alias("file_name"),
    )
    file_lines = lookup_join(lines, checkpoint(file_names), ["batch_no"])
    text_files.write_files(file_lines.withColumnRenamed("message", "line"), output_dir)
    return file_lines.select("message_no", "batch_no", "line_no", "batch_key")
