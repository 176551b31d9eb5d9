"""Groups of spelling variants: a word leads to a much more frequent one that is a single edit away, and so on."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    nvl2,
    overlay,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from tagloom.functions.columns import evaluate_once
from tagloom.functions.text import ascii_lower
from tagloom.llm.frames import join_results
from tagloom.llm.partenum import PartEnumConfig, find_near_pairs
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.operators.lookups import lookup_tokens

#: Regular expression matching a sequence of Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, word`` for every ``WORD_PATTERN`` match in the full ``text``, with ASCII letters lowercased.

    Null text produces no rows.
    """
    tokens = explode(
        regexp_extract_all(col("text").cast("string"), lit(WORD_PATTERN), 0)
    )
    return docs.select("doc_id", tokens.alias("word")).withColumn(
        "word", evaluate_once(ascii_lower("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    config: PartEnumConfig = PartEnumConfig(),
) -> DataFrame:
    """Return one row per ``word`` that meets ``min_length`` and ``min_count``, given one row per occurrence.

    ``n`` is the word's frequency and ``n_near`` is the number of retained words at edit distance 1. ``form`` is the
    most frequent of those, with ties broken by code point order, provided its frequency satisfies
    ``form_n >= dominance * n``; otherwise ``form`` and ``form_n`` are null. ``root`` is the last word in the chain
    of forms, which may be the word itself.

    Null words are skipped, duplicate rows are each counted, and other columns are ignored. Empty input produces
    empty output. Words are compared in full regardless of length.
    """
    if dominance <= 1:
        raise ValueError(
            f"A form must be more frequent than its variants, but the dominance is {dominance}"
        )
    with ScratchSpace(occurrences.sparkSession) as scratch:
        counts = (
            occurrences.where(length("word") >= min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        words = scratch.store(counts.where(col("n") >= min_count))
        with_forms = scratch.store(
            _with_preferred_forms(words, find_near_pairs(words, config), dominance)
        )
        with_roots = with_forms.join(
            _resolve_roots(with_forms, scratch), "word", "left"
        )
        return store(
            with_roots.select(
                "word",
                "form",
                coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def normalize_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each variant in the full ``text`` with its root, and add ``n_respelt``, the number of words replaced.

    ``variants`` is the output of ``group_variants`` or a subset of its rows. A replacement preserves the original
    word's leading capital or all-uppercase spelling, considering ASCII letters only. The rest of the text is
    unchanged. Null text stays null, with a count of 0. Rows are processed independently, other columns pass through,
    and empty input produces empty output.

    Documents are never shuffled. If ``variants`` is very large, only the occurrences of rare words are shuffled.
    """
    text = col("row.text").cast("string")
    tokens = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    roots = variants.where("root != word").selectExpr("word AS term", "root")
    lowercase_tokens = transform(tokens, lambda token: ascii_lower(token))
    with_entries = lookup_tokens(
        docs.select(struct("*").alias("row")), lowercase_tokens, roots, "entries"
    )

    normalized_tokens = zip_with(
        tokens,
        "entries.root",
        lambda token, root: nvl2(root, _match_case(token, root), token),
    )
    text_parts = zip_with(
        split(text, WORD_PATTERN),
        normalized_tokens,
        lambda separator, token: concat_ws("", separator, token),
    )
    n_replaced = zeroifnull(array_size(array_compact("entries"))).cast("long")
    row = col("row").withField(
        "text", when(n_replaced > 0, array_join(text_parts, "")).otherwise(text)
    )
    return with_entries.select(
        evaluate_once(row.withField("n_respelt", n_replaced)).alias("row")
    ).select("row.*")


def _match_case(token: Column, root: Column) -> Column:
    uppercase = translate(root, ascii_lowercase, ascii_uppercase)
    capitalized = overlay(root, substring(uppercase, 1, 1), 1)
    is_uppercase = token.rlike("[A-Z]") & ~token.rlike("[a-z]")
    return (
        when(is_uppercase, uppercase)
        .when(token.rlike("^[A-Z]"), capitalized)
        .otherwise(root)
    )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    """Add the ``n_near``, ``form`` and ``form_n`` columns to ``words``.

    Key skew is not a concern: a word has at most about ``2 * length * alphabet_size`` neighbors at edit distance 1.
    """
    symmetric_pairs = pairs.union(pairs.select("other", "word")).join(
        words.toDF("other", "other_n"), "other"
    )
    most_frequent = F.min(struct((-col("other_n")).alias("rarity"), "other"))
    neighbor_stats = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = when(-col("best.rarity") >= dominance * col("n"), col("best"))
    form_columns = {
        "n_near": zeroifnull("n_near"),
        "form": form["other"],
        "form_n": -form["rarity"],
    }
    return (
        words.join(neighbor_stats, "word", "left")
        .withColumns(form_columns)
        .drop("best")
    )


def _resolve_roots(with_forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``word, root`` for each word that has a form, using pointer jumping.

    Frequencies grow geometrically along a chain, so chains are short, and each join halves their length.
    """
    pointers = with_forms.dropna(subset="form").selectExpr("word", "form AS root")
    while True:
        joined = scratch.store(
            join_results(pointers, pointers.toDF("root", "beyond"), "root", "left")
        )
        pointers = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.dropna(subset="beyond").isEmpty():
            return pointers
