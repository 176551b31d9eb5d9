import random
import re
from collections import Counter
from itertools import permutations, product
from unittest import mock

import pytest

from tagloom.llm import partenum, spelling
from tagloom.llm.partenum import PartEnumConfig
from tests.helpers import collect_sorted_tuples
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.variants import generate_single_edits, build_variant_groups


def make_words_df(spark, words):
    return spark.createDataFrame(zip(words), "word string")


def brute_force_near_pairs(words):
    alphabet = set("".join(words))
    return sorted(
        (word, other)
        for word in words
        for other in generate_single_edits(word, alphabet) & words
        if word < other
    )


def test_signatures_cover_all_near_pairs_with_few_false_positives(spark):
    rng = random.Random(0)
    base_words = [word for word in make_random_text(600, 0).split() if len(word) > 7]
    words = {
        *base_words,
        *(
            other
            for word in base_words
            for other in rng.sample(sorted(generate_single_edits(word, "aeé🙂")), 3)
        ),
    }
    entries = partenum._explode_signatures(
        partenum._with_digests(make_words_df(spark, words), 5), 5
    )
    signatures = entries.select("word", "signature", "size")
    matches = signatures.join(
        signatures.withColumnRenamed("word", "other"), ["signature", "size"]
    ).where("word < other")
    candidates = set(collect_sorted_tuples(matches.select("word", "other")))
    assert set(brute_force_near_pairs(words)) <= candidates
    assert len(candidates) < 0.02 * len(words) ** 2 / 2


def test_splits_oversized_anagram_buckets_without_losing_pairs(spark, either_path):
    words = {
        "common" + "".join(letters)
        for size in (5, 6)
        for letters in permutations("abcdeé", size)
    }
    words |= {
        "".join(letters) for size in range(5) for letters in product("x🙂", repeat=size)
    }
    original_verify = partenum._verified
    max_bucket_sizes = []

    def verify_spy(entries):
        max_bucket_sizes.append(
            entries.groupBy("bucket").count().groupBy().max("count").first()[0] or 0
        )
        return original_verify(entries)

    with mock.patch.object(partenum, "_verified", verify_spy):
        pairs = partenum.find_near_pairs(
            make_words_df(spark, words), PartEnumConfig(parts=4, bucket_words=20)
        )
    assert collect_sorted_tuples(pairs) == brute_force_near_pairs(words)
    assert len(max_bucket_sizes) >= 3 and max(max_bucket_sizes) <= 20


def test_grouping_requires_double_frequency_breaks_ties_by_code_point_and_resolves_roots(
    spark,
):
    counts = {"a" * length: 3 << length - 5 for length in range(5, 12)}
    counts |= {
        "house": 4,
        "mouse": 7,
        "hoùse": 7,
        "tiexx": 3,
        "tiezx": 6,
        "tieéx": 6,
        "rare!": 2,
        "tiex": 99,
    }
    occurrences = [word for word, count in counts.items() for _ in range(count)]
    rows = collect_sorted_tuples(
        spelling.group_variants(
            with_conflicting_columns(make_words_df(spark, [*occurrences, *[None] * 3]))
        )
    )
    assert rows == build_variant_groups(occurrences)
    assert rows[0] == ("aaaaa", "aaaaaa", "a" * 11, 3, 1, 6)
    assert {
        ("house", None, "house", 4, 2, None),
        ("tiexx", "tiezx", "tiezx", 3, 2, 6),
    } <= set(rows)


def test_extract_words_reads_full_text_and_lowercases_only_ascii(spark):
    long_word = "ab" * 1500
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "Écoles,ÉCOLE;écoles×2 ĀĀĀĀĀ",
        "word " * 200_000 + f"{long_word} {long_word}s finale",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts * 3, ids=[None, 1, 1] * len(texts))
    )
    tokens = [
        token for text in texts * 3 for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = build_variant_groups(
        re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens
    )
    assert (
        collect_sorted_tuples(spelling.group_variants(spelling.extract_words(docs)))
        == expected
    )
    assert {long_word, "finale", "École", "écoles×"} <= {row[0] for row in expected}


def test_includes_very_long_word(spark):
    [row] = spelling.group_variants(
        spelling.extract_words(make_documents_df(spark, ["Yy" * 100_000] * 3))
    ).collect()
    assert tuple(row) == ("y" * 200_000, None, "y" * 200_000, 3, 0, None)


def test_empty_input_returns_no_words(spark):
    assert (
        spelling.group_variants(
            spelling.extract_words(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(make_words_df(spark, []), dominance=1)


def test_normalize_spelling_preserves_case_separators_and_extra_columns(
    spark, either_path
):
    # The misspellings are intentional test data.
    roots = [("cofee", "coffee"), ("coffee", "coffee"), ("écle", "école")]
    cases = {
        "cofee, Cofee\n\tCOFEE 2cofee🙂 cofees coffee": (
            "coffee, Coffee\n\tCOFFEE 2coffee🙂 cofees coffee",
            4,
        ),
        " (écle) Écle ": (" (école) Écle ", 1),
        "tea " * 20_000 + "cofee": ("tea " * 20_000 + "coffee", 1),
        **{text: (text, 0) for text in (None, "", " 12 ", "Coffee")},
    }
    rows = [(None, text, str(text), "own", "own") for text in cases] * 2
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, row string, entries string, n_respelt string"
    )
    normalized = spelling.normalize_spelling(
        docs, spark.createDataFrame(roots, "word string, root string")
    )
    expected = [
        (None, corrected, str(text), "own", count)
        for text, (corrected, count) in cases.items()
    ] * 2
    assert Counter(map(tuple, normalized.collect())) == Counter(expected)


def test_normalize_spelling_with_corpus_variants_leaves_only_roots(spark):
    docs = make_documents_df(
        spark, ["abcde " * 3, "abcdef " * 6, "abcdefg " * 12, "other " * 3]
    )
    variants = spelling.group_variants(spelling.extract_words(docs))
    word_counts = (
        spelling.extract_words(spelling.normalize_spelling(docs, variants))
        .groupBy("word")
        .count()
    )
    assert collect_sorted_tuples(word_counts) == [("abcdefg", 21), ("other", 3)]
    assert spelling.normalize_spelling(docs.limit(0), variants).collect() == []
    assert collect_sorted_tuples(
        spelling.normalize_spelling(docs, variants.limit(0)).drop("n_respelt")
    ) == collect_sorted_tuples(docs)
