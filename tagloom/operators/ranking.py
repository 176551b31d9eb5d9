"""Skew-safe ranking and row numbering that never send all rows of a hot key, or all duplicates of a row, to one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from tagloom.functions.columns import ColumnOrName, array_literal
from tagloom.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from tagloom.operators.sizing import ROW_OVERHEAD_BYTES, fits_broadcast, get_parallelism
from tagloom.sources.bucketed import MAX_BUCKETS, write_bucketed
from tagloom.sources.workspace import checkpoint, make_unique_path

#: The run id column added by ``split_into_sorted_runs``.
RUN_COLUMN = "run"

_COPIES_PER_CHUNK = 10_000


def top_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each key, with their one-based rank in ``rank_col``.

    Spark applies a small limit within each partition before the shuffle, so a hot key shuffles only
    ``limit`` rows per partition. Larger limits are not pushed down, so they use ``number_rows`` instead.
    """
    if limit <= int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = frame.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.where(col(rank_col) <= limit)
    ranked = number_rows(frame, keys, order, rank_col).where(col(rank_col) <= limit)
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def most_frequent(
    frame: DataFrame,
    keys: Sequence[str],
    item_col: str,
    limit: int,
    count_col: str = "occurrences",
) -> DataFrame:
    """Return each key's ``limit`` most frequent items as ``keys, rank, item_col, count_col``, breaking ties by item."""
    counts = frame.groupBy(*keys, item_col).agg(count("*").alias(count_col))
    return top_counts(counts, keys, item_col, limit, count_col)


def top_counts(
    counts: DataFrame,
    keys: Sequence[str],
    item_col: str,
    limit: int,
    count_col: str = "occurrences",
) -> DataFrame:
    """Like ``most_frequent``, for pre-aggregated counts."""
    return top_per_key(counts, keys, [desc(count_col), item_col], limit).select(
        *keys, "rank", item_col, count_col
    )


def number_rows(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    number: str,
    total_col: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Number each key's rows from 1 in the given order, and optionally add the key's row count as ``total_col``.

    A window would sort all rows of a key in one task. Here the rows are range-partitioned and sorted, so a hot key
    spans many partitions, and only one summary row per key and partition goes through a window. Ties are
    broken by source partition id. Keys must not be null. Without keys the whole DataFrame
    is numbered, and the result is in that order.

    If the rows derive from ``split_into_sorted_runs`` with the same order, pass its bucket count as ``num_buckets``.
    Then only the summary rows are shuffled.
    """
    with_offsets = (
        _with_offsets_by_union(frame, keys, order, num_buckets)
        if num_buckets
        else _with_offsets_by_join(frame, keys, order)
    )
    totals = [col("_total").alias(total_col)] if total_col else []
    return with_offsets.select(
        *frame.columns, (col("_serial") + col("_offset")).alias(number), *totals
    )


def split_into_sorted_runs(
    table: DataFrame, order: Sequence[ColumnOrName], rows_per_run: int
) -> tuple[DataFrame, int]:
    """Sort a stored table and split it into runs of up to ``rows_per_run`` rows, with ascending ids in ``RUN_COLUMN``.

    Returns the rows, saved as a table bucketed by run id, and the number of buckets.
    """
    num_buckets = min(
        max(get_parallelism(table), math.ceil(table.count() / rows_per_run)),
        MAX_BUCKETS,
    )
    run_id = expr(f"monotonically_increasing_id() div {rows_per_run}")
    with_run_id = _sort_by_range(table, order).select(
        *table.columns, run_id.alias(RUN_COLUMN)
    )
    return (
        write_bucketed(
            with_run_id,
            make_unique_path(table.sparkSession, "runs"),
            num_buckets,
            [RUN_COLUMN],
        ),
        num_buckets,
    )


def number_stored_rows(
    table: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], number: str
) -> DataFrame:
    """Like ``number_rows`` for a stored table, using a plain window if the table is too small to have a hot key."""
    if table.count() > HOT_KEY_ROWS.of(table):
        return number_rows(table, keys, order, number)
    return table.withColumn(
        number,
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"),
    )


def _sort_by_range(frame: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    partitioned = frame.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    return partitioned.sortWithinPartitions(*order, "_origin")


def _with_offsets_by_join(
    frame: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    position_cols = (
        spark_partition_id().alias("_run"),
        monotonically_increasing_id().alias("_serial"),
    )
    ordered = checkpoint(
        _sort_by_range(frame, [*keys, *order]).select(*frame.columns, *position_cols)
    )
    run_stats = ordered.groupBy(*keys, "_run").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    return (
        _with_key_offsets(ordered, run_stats, keys)
        if keys
        else _with_global_offsets(ordered, run_stats)
    )


def _with_offsets_by_union(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    num_buckets: int,
) -> DataFrame:
    """Attach offsets by adding a header row per key and run. They grow with keys times runs, so are not broadcast.

    A join would shuffle the rows, whereas a union of two co-partitioned tables shuffles neither side.
    """
    # Spark only detects that both sides are co-partitioned if the key is not qualified by a table name.
    rows = frame.withColumnRenamed(RUN_COLUMN, "_run")
    # The header row takes row number 1, so the last row number is the row count plus one.
    run_stats = (
        rows.groupBy(*keys, "_run")
        .agg(count("*").alias("_rows"))
        .withColumn("_last", col("_rows") + 1)
    )
    with_headers = rows.unionByName(
        _compute_key_offsets(run_stats, keys).repartition(num_buckets, "_run"),
        allowMissingColumns=True,
    )
    is_data_row = col("_offset").isNull()
    running_window = (
        Window.partitionBy(*keys, "_run")
        .orderBy(is_data_row, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header_values = {
        name: first(name).over(running_window) for name in ("_offset", "_total")
    }
    with_offsets = with_headers.withColumns(
        {
            "_is_row": is_data_row,
            "_serial": row_number().over(running_window),
            **header_values,
        }
    )
    return with_offsets.where("_is_row").withColumnRenamed("_run", RUN_COLUMN)


def _compute_key_offsets(run_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    offset = F.sum("_rows").over(key_window.orderBy("_run")) - col("_last")
    total = F.sum("_rows").over(key_window)
    return run_stats.select(
        *keys, "_run", offset.alias("_offset"), total.alias("_total")
    )


def _with_key_offsets(
    ordered: DataFrame, run_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    offsets = checkpoint(_compute_key_offsets(run_stats, keys))
    return ordered.join(
        broadcast(offsets) if fits_broadcast(offsets) else offsets,
        [*keys, "_run"],
        "left",
    )


def _with_global_offsets(ordered: DataFrame, run_stats: DataFrame) -> DataFrame:
    """Inline the offsets as a literal. Without keys there is only one run per partition, however large the input."""
    run_stats = sorted(run_stats.collect())
    cumulative_counts = [0, *accumulate(run["_rows"] for run in run_stats)]
    offsets = {
        run["_run"]: end - run["_last"]
        for run, end in zip(run_stats, cumulative_counts[1:])
    }
    offset_array = array_literal(
        [offsets.get(run_id) for run_id in range(max(offsets, default=0) + 1)],
        LongType(),
    )
    return ordered.withColumns(
        {
            "_offset": get(offset_array, "_run"),
            "_total": lit(cumulative_counts[-1]).cast("long"),
        }
    )


def number_copies(frame: DataFrame, number: str = "copy") -> DataFrame:
    """Number duplicate rows from 1, giving every row an identity independent of input order and partitioning.

    Duplicates are collapsed into a count before the shuffle and expanded after it. Very large counts are expanded
    in chunks that are distributed across the cluster.
    """
    counts = frame.groupBy(*frame.columns).agg(count("*").alias("_copies"))
    exceeds_chunk_size = col("_copies") > _COPIES_PER_CHUNK
    chunks = counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_CHUNK)))
    )
    chunks = chunks.where(~exceeds_chunk_size).unionByName(
        chunks.where(exceeds_chunk_size).repartition(get_parallelism(frame))
    )
    chunk_end = least("_copies", col("_first") + (_COPIES_PER_CHUNK - 1))
    return chunks.select(
        *frame.columns, explode(sequence("_first", chunk_end)).alias(number)
    )


def number_rare_copies(table: DataFrame, number: str = "copy") -> DataFrame:
    """Like ``number_copies`` for a stored table with few duplicates. For unique rows, only a hash is shuffled.

    Duplicate hashes set bits in a bitmap small enough to broadcast. A row whose bit is unset is unique. As the bitmap
    saturates, false positives cause more unique rows to be shuffled as well, but the result is the same.
    """
    row_hash = xxhash64(*table.columns)
    num_words = max(1, BROADCAST_BYTES.of(table) // (ROW_OVERHEAD_BYTES + 16))
    word_index = pmod(shiftright("_digest", 6), num_words).alias("_word")
    bit_mask = expr("shiftleft(1L, int(_digest & 63))")
    duplicate_hashes = (
        table.groupBy(row_hash.alias("_digest")).count().where("count > 1")
    )
    bitmap = checkpoint(
        duplicate_hashes.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    with_bits = (
        table.withColumn("_digest", row_hash)
        .select("*", word_index)
        .join(broadcast(bitmap), "_word", "left")
    )
    is_unique = zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    unique_rows = with_bits.where(is_unique).select(
        *table.columns, lit(1).cast("long").alias(number)
    )
    return unique_rows.union(
        number_copies(with_bits.where(~is_unique).select(*table.columns), number)
    )


def with_row_id(frame: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to every row. The result is checkpointed so that the ids stay stable after executor loss."""
    return checkpoint(frame.withColumn(id_col, monotonically_increasing_id()))


def with_ranked_list(
    rows: DataFrame, ranked: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Replace ``id_col`` with an array of the matching ``ranked`` rows (few per id), as structs sorted by ``rank``."""
    item = struct(*ranked.drop(id_col, "rank").columns).alias("item")
    ranked_lists = ranked.groupBy(id_col).agg(
        sort_array(collect_list(struct("rank", item)))["item"].alias(output_col)
    )
    return (
        rows.join(ranked_lists, id_col, "left")
        .withColumn(output_col, coalesce(output_col, array()))
        .drop(id_col)
    )
