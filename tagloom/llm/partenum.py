"""Similarity self-join for words at edit distance 1, using PartEnum (Arasu, Ganti and Kaushik 2006).

Each word is encoded as a binary vector with one dimension per "k-th occurrence of character c". An insertion or
deletion changes one dimension and a substitution changes two. Dimensions are hashed into *parts*, so matching words
differ in at most two parts. Omitting each pair of parts in turn gives a set of *signatures*, and matches share one.

Words with the same signature form a *bucket*, whose candidate pairs are verified with an equi-join. Signatures ignore
character order, so anagrams can make a bucket arbitrarily large. Oversized buckets are split losslessly: if the edit
is in one half of the word, the other half must be equal. Bisection repeats until the bucket is small enough.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, lit

from tagloom.functions.columns import evaluate_once
from tagloom.llm.frames import join_results
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.operators.sizing import get_parallelism

_WORDS_PER_TASK = 200_000


@dataclass(frozen=True)
class PartEnumConfig:
    """Performance tuning options. They do not affect which pairs are found."""

    #: More parts produce more signatures per word and fewer false-positive candidates.
    parts: int = 5
    #: Buckets with more words than this are split.
    bucket_words: int = 64

    def __post_init__(self) -> None:
        if self.parts < 3 or self.bucket_words < 1:
            raise ValueError(
                f"A signature needs at least three parts, and a bucket room for a word: {self}"
            )


def find_near_pairs(
    words: DataFrame, config: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Return all pairs ``word < other`` in the materialized table ``words`` that are exactly one edit apart.

    An edit inserts, deletes or substitutes one code point. Words must be distinct and non-null, but may be empty.
    """
    with ScratchSpace(words.sparkSession) as scratch:
        num_partitions = max(get_parallelism(words), words.count() // _WORDS_PER_TASK)
        checkpoint = scratch.store(
            _with_digests(
                words.select("word").repartition(num_partitions), config.parts
            )
        )
        entries, pair_dfs = _explode_signatures(checkpoint, config.parts), []
        while True:
            entries = entries.withColumn("bucket", _bucket_key())
            # Once the edit range is a single position, a bucket's words differ only there, so all of its pairs match.
            bucket_sizes = entries.where("stop - start > 1").groupBy("bucket").count()
            oversized = scratch.store(
                bucket_sizes.where(col("count") > config.bucket_words).select("bucket")
            )
            pair_dfs.append(
                scratch.store(
                    _verified(join_results(entries, oversized, "bucket", "anti"))
                )
            )
            if oversized.isEmpty():
                return store(reduce(DataFrame.union, pair_dfs).distinct())
            previous, checkpoint = checkpoint, scratch.store(
                join_results(entries, oversized, "bucket", "semi").drop("bucket")
            )
            scratch.drop(previous)
            entries = _bisect_edit_ranges(checkpoint)


def _with_digests(words: DataFrame, parts: int) -> DataFrame:
    """Add ``digests``, an array with one hash of the word's dimensions per part."""
    letters = "array_remove(array_distinct(split(word, '')), '')"
    occurrences = "sequence(1, length(word) - length(replace(word, letter)))"
    dimensions = expr(
        f"flatten(transform({letters}, letter -> transform({occurrences}, k -> xxhash64(letter, k))))"
    )
    digest = f"aggregate(dimensions, 0L, (digest, one) -> if(pmod(one, {parts}) = part, digest ^ one, digest))"
    with_dimensions = words.withColumn("dimensions", evaluate_once(dimensions))
    return with_dimensions.selectExpr(
        "word", f"transform(sequence(0, {parts - 1}), part -> {digest}) AS digests"
    )


def _explode_signatures(words: DataFrame, parts: int) -> DataFrame:
    """Return one row per word and ``signature``, where ``size`` is the length of the longer word in a candidate pair.

    Equal-length pairs can differ in two parts, and other pairs in one. The edit range ``[start, stop)`` initially
    covers the whole of the longer word.
    """

    def build_signature(omitted_parts: tuple[int, ...], length_delta: int) -> str:
        digests = ", ".join(
            f"digests[{part}]" if part not in omitted_parts else "1L"
            for part in range(parts)
        )
        return f"struct(xxhash64({digests}) AS signature, length(word) + {length_delta} AS size)"

    substitution_exprs = [
        build_signature(pair, 0) for pair in combinations(range(parts), 2)
    ]
    indel_exprs = [
        build_signature((part,), length_delta)
        for part in range(parts)
        for length_delta in (0, 1)
    ]
    signatures = words.selectExpr(
        "word", f"inline(array({', '.join(substitution_exprs + indel_exprs)}))"
    )
    return signatures.withColumns({"start": lit(0), "stop": col("size")})


def _bucket_key() -> Column:
    """Hash the signature and size together with the prefix and suffix outside the edit range."""
    return expr(
        "xxhash64(signature, size, left(word, start), right(word, size - stop))"
    )


def _bisect_edit_ranges(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(start + stop, 1)"
    halves = f"inline(array(struct(start, {midpoint} AS stop), struct({midpoint} AS start, stop)))"
    return entries.selectExpr("word", "signature", "size", halves)


def _verified(entries: DataFrame) -> DataFrame:
    """Return each bucket's pairs at edit distance 1. Two shorter words are compared in buckets of their own length."""
    candidates = entries.select(
        "bucket", "word", (length("word") == col("size")).alias("is_full")
    )
    pairs = candidates.join(
        candidates.toDF("bucket", "other", "other_is_full").hint("merge"), "bucket"
    )
    is_match = "word < other AND (is_full OR other_is_full) AND levenshtein(word, other, 1) = 1"
    return pairs.where(is_match).select("word", "other")
