import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, struct, xxhash64

from tagloom.functions.columns import uniform
from tagloom.llm import mixing, queries
from tagloom.llm.frames import document_key
from tagloom.llm.mixing import MixtureConfig
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)


def brute_force_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * source_sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_valid_plan(rows, texts, sources):
    source_sizes = Counter()
    for text, source in zip(texts, sources):
        source_sizes[source] += len(words_of(text))
    assert sorted(row["size"] for row in rows) == sorted(
        len(words_of(text)) for text in texts
    )
    for source, target in brute_force_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        rate, non_empty_rows = target / max(1, source_sizes[source]), [
            row for row in source_rows if row["size"]
        ]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
            for row in non_empty_rows
        )
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(non_empty_rows)) < 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


@pytest.fixture(scope="module")
def skewed():
    """Return texts and skewed sources: one dominant, some that successively hit the upsampling cap, one empty and one null."""
    rng = random.Random(0)
    sources = ["Z"] * 600 + ["a"] * 3 + ["b"] * 70 + ["é"] * 200 + [None] * 150
    texts = [f"w{i} " * rng.choice([1, 5, 5, 40, 300]) for i in range(len(sources))]
    return [*texts, *EDGE_CASE_TEXTS, None], [
        *sources,
        *["odd"] * len(EDGE_CASE_TEXTS),
        "wordless",
    ]


@pytest.fixture(scope="module")
def plan(spark, skewed):
    return mixing.plan_mix(make_documents_df(spark, skewed[0], source=skewed[1]))


def test_each_source_is_within_tolerance_of_target(plan, skewed):
    assert_valid_plan(plan.collect(), *skewed)


def test_plan_matches_systematic_sampling(spark, plan, skewed):
    random_cols = xxhash64(lit(0), document_key("source")), uniform(
        lit(0), struct("source")
    )
    docs = make_documents_df(spark, skewed[0], source=skewed[1])
    offsets = {}
    random_values = {
        row[0]: row[1:] for row in docs.select("doc_id", *random_cols).collect()
    }
    for row in sorted(
        plan.where("size > 0").collect(),
        key=lambda row: (row["size"], random_values[row.doc_id]),
    ):
        start = offsets.get(row.source, random_values[row.doc_id][1])
        offsets[row.source] = start + row.target / row.source_size
        assert row.taken == row["size"] * (
            math.floor(offsets[row.source]) - math.floor(start)
        )


def test_plan_is_independent_of_partitioning(spark, plan, skewed, partitioned):
    assert collect_sorted_tuples(
        mixing.plan_mix(
            make_documents_df(spark, skewed[0], source=skewed[1]).repartition(5)
        )
    ) == collect_sorted_tuples(plan)


def test_mix_replicates_rows_according_to_plan(spark, plan, skewed):
    docs = with_conflicting_columns(
        make_documents_df(spark, skewed[0], source=skewed[1])
    )
    mixed_df = mixing.mix(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan.collect()}
    )
    assert_columns_preserved(mixed_df.take(5))


def test_explicit_weights_with_duplicate_rows_and_null_ids(spark):
    ids, texts, sources = zip(
        *[(1, "a b", "x")] * 40, *[(None, "c d", "y")] * 20, (None, "e", "z")
    )
    docs = make_documents_df(spark, texts, ids, source=sources)
    mixed_df = mixing.mix(docs, MixtureConfig({"x": 1, "y": 4}, budget=100 / 121))
    assert Counter(row.source for row in mixed_df.collect()) == {"x": 10, "y": 40}


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix(make_documents_df(spark, [], source=[])).collect() == []


def test_sample_data_mix_meets_targets(spark, sample_dir):
    texts, sources = zip(
        *(
            (row["text"], row["source"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    assert_valid_plan(queries.source_mix(spark, sample_dir).collect(), texts, sources)
