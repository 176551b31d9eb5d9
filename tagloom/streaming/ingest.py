"""Clean incoming capture files and ingest them into the stored-posts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tagloom.operators.posts import clean_for_storage
from tagloom.sources import captures, messages
from tagloom.sources.post_store import COLUMNS, PostStore
from tagloom.streaming.sinks import AVAILABLE_NOW, Trigger, write_exactly_once


def ingest_captures(
    spark: SparkSession,
    capture_dir: str,
    store: PostStore,
    files_per_batch: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Watch a folder and append posts from capture files not yet loaded into ``store``.

    Files must be added to the folder atomically.
    """

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        posts_df = clean_for_storage(
            messages.parse_posts(store.unloaded(lines_df), "line", COLUMNS)
        )
        store.append(
            posts_df.withColumn("loaded_by", lit("watch")), last_batch=batch_id
        )

    return write_exactly_once(
        captures.stream_lines(spark, capture_dir, files_per_batch),
        store.table,
        append_batch,
        trigger,
    )
