"""Size limits that control an operator's execution strategy and file layout, but never which rows it returns.

Each limit is a Spark configuration property, so it can be tuned per cluster with ``--conf``. Every operator
that uses a limit has a fully partitioned fallback for input that exceeds it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, df_or_session: DataFrame | SparkSession) -> int:
        """Return the effective value for the given session, or for the given DataFrame's session."""
        spark = (
            df_or_session.sparkSession
            if isinstance(df_or_session, DataFrame)
            else df_or_session
        )
        return int(spark.conf.get(self.key, str(self.default)))


#: Maximum row count for a lookup table to be inlined in the query plan and probed without a join.
INLINE_ROWS = Limit("spark.tagloom.inlineRows", 50_000)

#: Maximum size in bytes for a lookup table or vector model to be broadcast.
BROADCAST_BYTES = Limit("spark.tagloom.broadcastBytes", 64 << 20)

#: Row count at which a join key is treated as a hot key and salted.
HOT_KEY_ROWS = Limit("spark.tagloom.hotKeyRows", 1_000_000)

#: Number of candidate hashtags that one task aggregates and ranks, across all of its posts.
TASK_CANDIDATES = Limit("spark.tagloom.taskCandidates", 2_000_000)

#: Posts per search run, a range of posts whose matches are numbered together. A task may process several runs.
RUN_POSTS = Limit("spark.tagloom.runPosts", 5_000)

#: Vectors per block for search and clustering when the model is not broadcast.
BLOCK_VECTORS = Limit("spark.tagloom.blockVectors", 20_000)

#: Input bytes per streaming micro-batch, which also bounds the work lost when a stream is stopped.
BATCH_BYTES = Limit("spark.tagloom.batchBytes", 8 << 30)

#: Number of bucket directories in a saved index; a lookup reads only one. Increase it as the index grows.
KEY_BUCKETS = Limit("spark.tagloom.keyBuckets", 16)

#: Maximum number of lines a task writes to each text file when extracting an archive.
FILE_LINES = Limit("spark.tagloom.fileLines", 25_000)

#: Bytes of a listed text file that a task reads at a time. Larger files are split across tasks.
READ_BYTES = Limit("spark.tagloom.readBytes", 16 << 20)
