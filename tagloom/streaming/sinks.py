"""Write a stream to a versioned table with exactly-once semantics."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagloom.sources.versioned import VersionedFolder

#: Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
#: Process all currently available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def write_exactly_once(
    stream_df: DataFrame,
    table: VersionedFolder,
    batch_handler: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call ``batch_handler`` for every micro-batch not yet committed to ``table``.

    The handler must commit the batch id as ``last_batch``. Spark replays the last batch after a restart,
    and the replay is skipped if that batch was already committed.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.current().last_batch:
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(write_if_uncommitted).option(
        "checkpointLocation", table.checkpoint_path
    )
    return writer.trigger(**trigger).start()
