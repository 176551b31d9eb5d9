"""Row and token lookups against a table whose size is not known in advance.

The table's size is checked first. A small table is broadcast or inlined; a large one uses a shuffle join with hot keys
salted. The table is read more than once, so pass a stored table or a checkpointed result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    first,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagloom.functions.columns import dictionary, evaluate_once
from tagloom.limits import BROADCAST_BYTES, HOT_KEY_ROWS, INLINE_ROWS
from tagloom.operators.sizing import (
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    collect_if_small,
)
from tagloom.sources.bucketed import MAX_BUCKETS, write_bucketed
from tagloom.sources.workspace import checkpoint, make_unique_path

# A key is salted only if it has more than this fraction of the rows, so fewer than 100,000 keys are ever salted.
_HOT_KEY_THRESHOLD = 1e-5
# Consecutive rows whose ids differ only in this many low-order bits share a bucket key.
_PARTITION_ID_BITS = 16


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return _salted_join(rows, table, on, how)


def prepare_lookup_join(
    table: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a reusable ``lookup_join`` function of ``rows`` and ``how``, checking the table's size only once."""
    if fits_broadcast(table):
        return lambda rows, how: rows.join(broadcast(table), list(on), how)
    return lambda rows, how: _salted_join(rows, table, on, how)


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*on).alias("_key")
    counts = rows.groupBy(key_hash).count()
    rows_per_salt = greatest(
        counts.agg(F.sum("count") * _HOT_KEY_THRESHOLD).scalar(),
        lit(HOT_KEY_ROWS.of(rows)),
    )
    salts_needed = ceil(col("count") / rows_per_salt).alias("_salts")
    hot_keys = checkpoint(counts.select("_key", salts_needed).where("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        joined = frame.select("*", key_hash).join(broadcast(hot_keys), "_key", "left")
        return joined.select(*frame.columns, salt.alias("_salt"))

    # Salt by partition id because, unlike a random number, it is stable across task retries.
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def lookup_tokens(
    frame: DataFrame,
    tokens: Column,
    table: DataFrame,
    output_col: str,
    counts: DataFrame | None = None,
    head_size: int = 0,
) -> DataFrame:
    """Add ``output_col``: an array with each token's matching ``table`` row as a struct, or null, in token order.

    ``table`` has one row per ``term``; the struct contains its other columns. A small table is probed map-side. For a
    large table, only the *head* is: the lookup results, including misses, for the most frequent tokens, which make up
    most of any text. Only the remaining occurrences, the *tail*, are shuffled; the rows they belong to are not.

    ``counts`` optionally provides precomputed ``occurrences`` for each ``term`` among the tokens. The head has
    ``INLINE_ROWS`` or ``head_size`` terms, whichever is larger, reduced as needed to fit in a broadcast.
    """
    entries = table.select(
        "term",
        struct(*(name for name in table.columns if name != "term")).alias("entry"),
    )
    entry_type = entries.schema["entry"].dataType
    if (entry_rows := collect_if_small(entries)) is not None:
        lookup_entry = dictionary(
            {term: entry.asDict(True) for term, entry in entry_rows}, entry_type
        )
        return frame.withColumn(output_col, transform(tokens, lookup_entry))

    if counts is None:
        counts = (
            frame.select(explode(tokens).alias("term"))
            .groupBy("term")
            .agg(count("*").alias("occurrences"))
        )
    head_rows = _collect_frequent_entries(
        counts, entries, max(head_size, INLINE_ROWS.of(table))
    )
    head_entries = {
        term: {"entry": entry and entry.asDict(True)} for term, entry in head_rows
    }
    probes = transform(
        "tokens", dictionary(head_entries, StructType().add("entry", entry_type))
    )
    probed = frame.select(
        struct("*").alias("row"), evaluate_once(tokens).alias("tokens")
    ).withColumn("probes", evaluate_once(probes))
    has_tail = exists("probes", isnull).eqNullSafe(True)
    resolved = probed.where(~has_tail).select(
        "row", col("probes.entry").alias("entries")
    )
    rows = resolved.union(_join_remaining_entries(probed.where(has_tail), entries))
    return rows.select("row.*", col("entries").alias(output_col))


def _collect_frequent_entries(
    counts: DataFrame, entries: DataFrame, num_terms: int
) -> list[Row]:
    """Collect ``term, entry`` for the ``num_terms`` most frequent terms, halving that until they fit in a broadcast."""
    num_terms = min(num_terms, BROADCAST_BYTES.of(entries) // ROW_OVERHEAD_BYTES)
    while num_terms:
        frequent_terms = (
            counts.dropna(subset="term")
            .orderBy(desc("occurrences"), "term")
            .limit(num_terms)
        )
        head = checkpoint(frequent_terms.select("term").join(entries, "term", "left"))
        if fits_broadcast(head):
            return head.collect()
        num_terms //= 2
    return []


def _join_remaining_entries(probed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``row, entries``, using a join to look up the ``tokens`` that are unresolved in ``probes``.

    The rows are staged in a table bucketed by row id range, which is written without a shuffle. The join results are
    repartitioned to match, so Spark can aggregate the union of the two co-partitioned sides without shuffling either.
    """
    spark = probed.sparkSession
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    head_expr = "transform(probes, (probe, position) -> nvl2(probe, struct(position, probe.entry AS entry), NULL))"
    tail_expr = "transform(probes, (probe, position) -> nvl2(probe, NULL, struct(position, tokens[position] AS term)))"
    split_tokens = probed.selectExpr(
        "row",
        f"array_compact({head_expr}) AS known",
        f"array_compact({tail_expr}) AS rare",
    )
    numbered = split_tokens.withColumn("serial", monotonically_increasing_id())
    keyed = numbered.withColumn("home", shiftright("serial", _PARTITION_ID_BITS))
    staged = write_bucketed(
        keyed, make_unique_path(spark, "lookup"), num_buckets, ["home"]
    )

    joined = lookup_join(
        staged.select("home", "serial", inline("rare")), entries, ["term"], "left"
    )
    tail_entries = joined.select(
        "home", "serial", struct("position", "entry").alias("answer")
    ).repartition(num_buckets, "home")
    # Spark only detects that both sides are co-partitioned if the key is not qualified by a table name.
    sides = (
        side.withColumnRenamed("home", "bucket_key") for side in (staged, tail_entries)
    )
    grouped = DataFrame.unionByName(*sides, allowMissingColumns=True).groupBy(
        "bucket_key", "serial"
    )
    staged_cols = (
        first(name, ignorenulls=True).alias(name) for name in ("row", "known")
    )
    merged = grouped.agg(*staged_cols, collect_list("answer").alias("answers"))
    return merged.selectExpr("row", "sort_array(known || answers).entry AS entries")
