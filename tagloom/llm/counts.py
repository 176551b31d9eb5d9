"""Sharded count tables with integer keys, for data too large to broadcast or to shuffle as one row per key.

Each row packs many entries: ``part`` identifies their partition, ``keys`` holds the sorted keys and ``values``
holds a few integers per key. Both are varint-encoded, taking about four bytes per entry instead of forty for a
Spark row. Entries are hash-partitioned by key for aggregation and lookup. A key appears at most once per row,
so even a hot key that accounts for a third of all tokens causes no skew.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tagloom.functions.matrices import as_array, as_list_array
from tagloom.llm.memory import retain_freed_memory
from tagloom.llm.texts import HASH_MULTIPLIER, get_bytes_and_offsets, iter_text_slices

TABLE_SCHEMA = "part long, keys binary, values binary"
#: Approximate size of the arrays a task allocates to process one row.
ROW_MEGABYTES = 192

_RESPONSE_SCHEMA = "part long, shard long, values binary"
# Packing and unpacking allocate several arrays as large as their input, so they work in chunks of this size.
_AT_ONCE = 1 << 16


class Entries(NamedTuple):
    #: Distinct unsigned 64-bit integers in ascending order.
    keys: np.ndarray
    #: One row of non-negative integers per key.
    values: np.ndarray


def pack(
    numbers: np.ndarray, sizes: np.ndarray | None = None, ascending: bool = False
) -> pa.Array:
    """Varint-encode ``numbers`` in groups of ``sizes`` (one group by default), with delta encoding if ``ascending``."""
    numbers = numbers.ravel()
    bounds = np.concatenate([[0], np.cumsum(len(numbers) if sizes is None else sizes)])
    data = bytearray()
    offsets = np.zeros(len(bounds), np.int32)
    for start in range(0, len(numbers), _AT_ONCE):
        chunk = numbers[start : start + _AT_ONCE].astype(np.uint64)
        groups = slice(*np.searchsorted(bounds, [start, start + len(chunk) + 1]))
        chunk_bounds = bounds[groups] - start
        if ascending:
            previous = np.append(np.uint64(numbers[start - 1]), chunk)
            previous[chunk_bounds] = 0
            chunk -= previous[:-1]
        encoded, starts = _encode_varints(chunk)
        offsets[groups] = len(data) + starts[chunk_bounds]
        data += encoded.data
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original numbers and group sizes."""
    data, offsets = get_bytes_and_offsets(as_array(packed))
    numbers = np.empty(np.count_nonzero(data < 128), np.uint64)
    bounds = np.zeros(len(offsets), np.int64)
    start = num_decoded = 0
    while start < len(data):
        end_positions = start + np.flatnonzero(data[start : start + _AT_ONCE] < 128)
        groups = slice(*np.searchsorted(offsets, [start, end_positions[-1] + 2]))
        bounds[groups] = num_decoded + np.searchsorted(end_positions, offsets[groups])
        numbers[num_decoded : num_decoded + len(end_positions)] = _decode_varints(
            data, end_positions
        )
        start = end_positions[-1] + 1
        num_decoded = num_decoded + len(end_positions)
    if ascending:
        group_starts = np.unique(bounds)[:-1]
        numbers[group_starts[1:]] -= np.add.reduceat(numbers, group_starts)[:-1]
        np.cumsum(numbers, out=numbers)
    return numbers, np.diff(bounds)


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return LEB128 bytes (7 bits each, low bits first, top bit marks continuation) and each number's offset."""
    widths = np.ones(len(numbers), np.uint8)
    for bits in range(7, int(numbers.max()).bit_length(), 7):
        widths += numbers >= 1 << bits
    starts = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        numbers = numbers[remaining] >> 7
        positions = positions[remaining] + 1
    return data, starts


def _decode_varints(data: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
    """Decode the varints whose last bytes are at ``end_positions``, reading backwards."""
    numbers = data[end_positions].astype(np.uint64)
    remaining = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[remaining] - 1
    while len(remaining):
        numbers[remaining] = numbers[remaining] << 7 | data[positions] & 127
        has_more = np.flatnonzero(data[positions - 1] > 127)
        remaining = remaining[has_more]
        positions = positions[has_more] - 1
    return numbers


def read(rows: pa.RecordBatch | pa.Table, width: int) -> Entries:
    """Decode rows into entries with ``width`` values per key, summing the values of duplicate keys."""
    entries = Entries(keys_of(rows), unpack_matrix(rows["values"], width))
    return entries if len(rows) < 2 else _merge_entries(entries)[0]


def keys_of(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return unpack(rows["keys"], ascending=True)[0]


def unpack_matrix(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return unpack(packed)[0].view(np.int64).reshape(-1, width)


def as_columns(part: int, entries: Entries) -> dict[str, pa.Array]:
    return {
        "part": pa.array([part]),
        "keys": pack(entries.keys, ascending=True),
        "values": pack(entries.values),
    }


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, passed as a single-row batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory(ROW_MEGABYTES)
        return (
            func(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
        )

    return df.mapInArrow(apply, schema)


def split_by_shard(
    df: DataFrame, get_entries: Callable[[pa.RecordBatch], Entries], num_shards: int
) -> DataFrame:
    """Split each row's entries into one row per shard, recording the original ``part`` as ``sender``."""

    def split_row(row: pa.RecordBatch) -> pa.RecordBatch:
        keys, values = get_entries(row)
        order, shard_ids, sizes = _sort_by_shard(keys, num_shards)
        keys = pack(keys[order], sizes, True)
        values = pack(values.take(order, axis=0), sizes * values.shape[1])
        sender = np.repeat(row["part"], len(shard_ids))
        return pa.record_batch(
            {"part": shard_ids, "keys": keys, "values": values, "sender": sender}
        )

    return map_rows(df, split_row, f"{TABLE_SCHEMA}, sender long")


def group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by shard, with one partition per shard."""
    # Re-alias the columns to their own names, because Spark cannot cogroup two DataFrames that share a column.
    with_shard = rows.toDF(*rows.columns).withColumn("shard", col("part").cast("int"))
    return with_shard.repartitionById(num_shards, "shard").groupBy("shard")


def sum_by_key(sharded: DataFrame, width: int, num_shards: int) -> DataFrame:
    """Sum values by key, returning a count table with one row per shard."""

    def sum_shard(rows: pa.Table) -> pa.Table:
        return pa.table(as_columns(rows["part"][0].as_py(), read(rows, width)))

    return group_by_shard(sharded, num_shards).applyInArrow(sum_shard, TABLE_SCHEMA)


def aggregate_with_senders(
    sharded: DataFrame,
    num_shards: int,
    finalize: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Like ``sum_by_key`` with one count per key, optionally applying ``finalize`` to each shard's id and counts.

    Each row also records its ``senders`` and the indices of their keys (``places``), so ``respond_to_senders``
    can return values without shuffling and searching for the keys again.
    """

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        shard, (keys, sizes) = rows["part"][0].as_py(), unpack(
            rows["keys"], ascending=True
        )
        sums, indices = _merge_entries(Entries(keys, unpack_matrix(rows["values"], 1)))
        entries = (
            Entries(sums.keys, finalize(shard, sums.values[:, 0])) if finalize else sums
        )
        sender_info = {
            "senders": as_array(rows["sender"]),
            "places": pack(indices, sizes, ascending=True),
        }
        list_columns = {
            name: as_list_array(values, [len(rows)])
            for name, values in sender_info.items()
        }
        return pa.table(as_columns(shard, entries) | list_columns)

    return group_by_shard(sharded, num_shards).applyInArrow(
        aggregate_shard, f"{TABLE_SCHEMA}, senders array<long>, places array<binary>"
    )


def respond_to_senders(
    aggregated: DataFrame, get_values: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Like ``lookup_keys`` for the senders in ``aggregated``. ``get_values`` returns one row per key of a shard."""

    def build_responses(row: pa.RecordBatch) -> pa.RecordBatch:
        values = get_values(row)
        packed = row["places"].flatten()
        responses = []
        for chunk in iter_text_slices(packed, _AT_ONCE):
            indices, sizes = unpack(packed[chunk], ascending=True)
            responses.append(
                pack(
                    values.take(indices.view(np.int64), axis=0), sizes * values.shape[1]
                )
            )
        shard = np.repeat(row["part"], len(packed))
        return pa.record_batch(
            {
                "part": row["senders"].flatten(),
                "shard": shard,
                "values": pa.concat_arrays(responses),
            }
        )

    return _group_by_sender(
        map_rows(aggregated.drop("keys"), build_responses, _RESPONSE_SCHEMA)
    )


def lookup_keys(
    df: DataFrame,
    table: DataFrame,
    width: int,
    num_shards: int,
    get_keys: Callable[[pa.RecordBatch], np.ndarray] = keys_of,
) -> DataFrame:
    """Look up keys in ``table``, returning packed ``answers`` for each ``part`` of ``df`` that requests any."""

    def build_request(row: pa.RecordBatch) -> Entries:
        keys = get_keys(row)
        return Entries(keys, np.empty((len(keys), 0), np.int64))

    def build_responses(requests: pa.Table, rows: pa.Table) -> pa.Table:
        entries = read(rows, width)
        packed = as_array(requests["keys"])
        responses = pa.chunked_array(
            [
                _lookup_packed_values(packed[chunk], entries)
                for chunk in iter_text_slices(packed, _AT_ONCE)
            ],
            pa.binary(),
        )
        return pa.table(
            {"part": requests["sender"], "shard": requests["part"], "values": responses}
        )

    cogrouped = group_by_shard(
        split_by_shard(df, build_request, num_shards), num_shards
    ).cogroup(group_by_shard(table, num_shards))
    return _group_by_sender(cogrouped.applyInArrow(build_responses, _RESPONSE_SCHEMA))


def decode_responses(
    responses: pa.ListArray, keys: np.ndarray, width: int, num_shards: int
) -> np.ndarray:
    """Return the values for a row's requested ``keys``, in request order. Keys missing from the table get zeros."""
    indices = np.empty(len(keys), np.intp)
    indices[_sort_by_shard(keys, num_shards)[0]] = np.arange(len(keys))
    return unpack_matrix(responses.flatten(), width).take(indices, axis=0)


def _lookup_packed_values(packed_keys: pa.Array, entries: Entries) -> pa.Array:
    (keys, sizes), width = unpack(packed_keys, ascending=True), entries.values.shape[1]
    if not len(entries.keys):
        return pack(np.zeros((len(keys), width), np.int64), sizes * width)
    indices = np.searchsorted(entries.keys[:-1], keys)
    return pack(
        entries.values.take(indices, axis=0) * (entries.keys[indices] == keys)[:, None],
        sizes * width,
    )


def _group_by_sender(responses: DataFrame) -> DataFrame:
    sorted_values = sort_array(collect_list(struct("shard", "values")))["values"]
    return responses.groupBy("part").agg(sorted_values.alias("answers"))


def _merge_entries(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Sum unsorted entries by key, returning the sums and each input entry's index into them."""
    keys, inverse = np.unique(entries.keys, return_inverse=True)
    sums = np.zeros((entries.values.shape[1], len(keys)), np.int64)
    for total, column in zip(sums, entries.values.T):
        np.add.at(total, inverse, column)
    return Entries(keys, np.ascontiguousarray(sums.T)), inverse


def _sort_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by shard, the ids of the non-empty shards, and their key counts."""
    shard_ids = keys * HASH_MULTIPLIER
    shard_ids >>= 32
    shard_ids = (shard_ids.astype(np.uint32) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    sizes = np.bincount(shard_ids)
    return np.argsort(shard_ids, kind="stable"), np.flatnonzero(sizes), sizes[sizes > 0]
