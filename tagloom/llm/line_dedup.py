"""Line-level deduplication of repeated text such as menus, footers and licence blocks.

Each sliding window of consecutive lines (three by default) is hashed. Only hashes and line numbers are shuffled
to find duplicate windows. The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tagloom.functions.columns import evaluate_once
from tagloom.llm.frames import join_results, document_key, nest_rows
from tagloom.llm.occurrences import find_duplicate_occurrences
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import WORD_PATTERN


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add a ``removed_lines`` count, keeping every row.

    A window is ``window_size`` lines that each contain a word, compared exactly; blank lines between them are
    ignored when comparing and removed with the window. The first occurrence is kept, ordered by ``doc_id`` and
    then by position in the document. Null ids sort first, and different texts with the same id are ordered by
    hash. Duplicate rows count as one document and get identical results. Null texts and texts with too few
    lines are unchanged; a text that loses all its lines becomes empty. Empty input gives empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = find_duplicate_occurrences(
            scratch.store(_hash_line_windows(docs, window_size))
        )
        ranges = collect_set(struct("start", "last"))
        line_numbers = flatten(
            transform(ranges, lambda window: sequence(window["start"], window["last"]))
        )
        removals = store(
            duplicates.groupBy("document").agg(
                array_distinct(line_numbers).alias("covered")
            )
        )

    joined = join_results(nest_rows(docs, document_key()), removals, "document", "left")
    has_duplicates = col("covered").isNotNull()
    with_lines = joined.withColumn(
        "lines", evaluate_once(when(has_duplicates, _split_lines("row.text")))
    )
    remaining_lines = transform(
        array_except(_array_indices("lines"), "covered"),
        lambda index: get("lines", index),
    )
    text = when(has_duplicates, array_join(remaining_lines, "\n")).otherwise(
        col("row.text")
    )
    removed_count = zeroifnull(array_size("covered")).cast("long")
    updated_row = (
        col("row").withField("text", text).withField("removed_lines", removed_count)
    )
    return with_lines.select(updated_row.alias("row")).select("row.*")


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its ``document``, first and last line numbers, and a 128-bit ``digest``."""
    with_lines = docs.select(
        document_key(), evaluate_once(_split_lines("text")).alias("lines")
    )
    nonblank_indices = F.filter(
        _array_indices("lines"), lambda index: get("lines", index).rlike(WORD_PATTERN)
    )
    indexed = with_lines.withColumn("with_words", evaluate_once(nonblank_indices))

    def hash_window(_: Column, index: Column) -> Column:
        line_numbers = [
            get("with_words", index + offset) for offset in range(window_size)
        ]
        lines = [get("lines", line_number) for line_number in line_numbers]
        digest = struct(
            xxhash64(*lines).alias("high"), xxhash64(lit(1), *lines).alias("low")
        )
        return struct(
            line_numbers[0].alias("start"),
            line_numbers[-1].alias("last"),
            digest.alias("digest"),
        )

    window_starts = F.slice(
        "with_words", 1, greatest(array_size("with_words") - (window_size - 1), lit(0))
    )
    return indexed.select("document", inline(transform(window_starts, hash_window)))


def _split_lines(text_col: str) -> Column:
    return split(col(text_col).cast("string"), "\n")


def _array_indices(array_col: str) -> Column:
    return sequence(lit(0), array_size(array_col) - 1)
