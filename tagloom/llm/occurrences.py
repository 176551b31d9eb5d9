"""Corpus-wide detection of duplicate document segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tagloom.llm.frames import join_skewed_aggregate


def find_duplicate_occurrences(segments: DataFrame) -> DataFrame:
    """Return the ``document, start, digest, ...`` rows whose digest also occurs at a smaller ``document, start``.

    Each digest's first position is a minimum, so it is partially aggregated before the shuffle. Only repeated
    digests are joined back, and adaptive query execution splits skewed partitions of that join, so no single task
    has to process every occurrence of a digest. ``segments`` is scanned twice.
    """
    position = struct("document", "start")
    digest_stats = segments.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    repeated = digest_stats.where("occurrences > 1").select("digest", "first")
    return (
        join_skewed_aggregate(segments, repeated, "digest")
        .where(position > col("first"))
        .select(*segments.columns)
    )
