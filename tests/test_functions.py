"""Example-based and property-based tests for column expressions. All texts are synthetic."""

import string
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, length, lit, md5
from pyspark.sql.types import IntegerType

from tagloom.functions import columns, emoticons, geo, hashtags, text, times, vectors
from tagloom.sources.schemas import PLACE_TYPE
from tests.helpers import get_physical_plan, place_of, settings, collect_sorted_tuples


def evaluate(spark, expression):
    [(value,)] = collect_sorted_tuples(spark.range(1).select(expression.alias("value")))
    return value


@pytest.mark.parametrize(
    ("function", "given_text", "expected"),
    [
        (text.denoise, "RT @ann Hi &amp; bye http://x.y a@b.c #Tag", "Hi bye #Tag"),
        (text.denoise, "rt HTTP://X RT:", "rt HTTP://X RT:"),
        (text.denoise, "café \U0001f600 ok", "caf  ok"),
        (text.denoise, "a\xa0b\tc", "a b c"),
        (text.denoise, None, ""),
        (text.strip_punctuation, "it's #fun - ok!", "its fun  ok"),
        (text.strip_punctuation, string.punctuation + "é¿", "é¿"),
        (text.strip_minor_punctuation, "it's #fun - ok! :)", "its #fun ok! "),
        (text.strip_minor_punctuation, string.punctuation, "!#$%&<=>?_~"),
        (text.pad_symbols, "it's a=b!", "it  '  s a = b ! "),
        (text.pad_symbols, "#a, :) \\", "#a, :)  \\ "),
        (text.trim, "\t\N{IDEOGRAPHIC SPACE} a  b \n", "a  b"),
        (text.ascii_lower, "CAFÉ", "cafÉ"),
        (
            text.tokens,
            " a\x85b\N{ZERO WIDTH SPACE}c\N{LINE SEPARATOR}",
            ["a", "b\N{ZERO WIDTH SPACE}c"],
        ),
        (
            text.training_tokens,
            "RT Really?! #Cof.fee :)",
            ["really", "?", "!", "#coffee"],
        ),
        (
            lambda t: text.drop_tokens_containing(t, [":)", ":(", ","]),
            "yes, great:) day :(",
            "day",
        ),
        (
            lambda t: text.drop_tokens_containing(t, text.ESCAPE_RESIDUE),
            "so excited xf0x9f boxes now",
            "so now",
        ),
        (lambda t: text.tokens_containing(t, "#"), "#A x c# #A", ["#A", "c#", "#A"]),
        (lambda t: emoticons.marker_score(t, ":)"), ":) :)", 2),
        (lambda t: emoticons.marker_score(t, ":)"), "great:)", 3),
        (lambda t: emoticons.marker_score(t, ":)"), ":-)", 0),
        (lambda t: emoticons.concat_marker_tokens(t, ":("), "a:( b :(c", "a:(:(c"),
        (lambda t: hashtags.append_hashtag(lit("tea"), t), "Été_1", "tea #été_1"),
        (lambda t: hashtags.append_hashtag(lit("tea"), t), "", "tea"),
        (hashtags.strict_kind, "c#", None),
        (hashtags.kind, "c#", "hashtag"),
        (hashtags.page_url, "#a b", "https://twitter.com/hashtag/a b"),
    ],
)
def test_text_cases(spark, function, given_text, expected):
    assert evaluate(spark, function(lit(given_text).cast("string"))) == expected


CHARACTERS = "RTab@&#:)!?=.'\\ \t\n\x1f\x85\xa0é\x00\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}\U0001f600"
TEXT_FRAGMENTS = st.sampled_from([*CHARACTERS, "RT", "http", "ht", "tp", " A.éb "])
TERMS = ["ab", "rt", "#a", "a\x00b", "!"]


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=40, max_size=60
    )
)
def test_text_cleaning_invariants(spark, texts):
    stripped = text.strip_minor_punctuation("text")
    df = spark.createDataFrame(zip(texts), "text string").select(
        "text",
        text.tokens("text").alias("tokens"),
        text.training_tokens("text").alias("training_tokens"),
        text.trim("text").alias("trimmed"),
        text.denoise("text").alias("denoised"),
        expr(text.denoise_sql("text")).alias("denoised_by_sql"),
        text.pad_symbols("text").alias("padded"),
        (text.strip_minor_punctuation(stripped) == stripped).alias("is_idempotent"),
        (
            text.training_tokens("text")
            == text.tokens(text.to_storable_text(text.to_readable_text("text")))
        ).alias("agrees"),
        (text.to_storable_text("text") == text.pad_symbols(stripped)).alias(
            "pads_alike"
        ),
        array(*(text.may_hold("text", term) for term in TERMS)).alias("may_hold"),
    )
    for row in df.collect():
        clean_tokens = [
            t
            for t in row.text.split()
            if t != "RT" and not any(noise in t for noise in ("http", "@", "&"))
        ]
        assert row.tokens == row.text.split()
        assert row.trimmed == row.text.strip()
        assert (
            row.denoised
            == row.denoised_by_sql
            == "".join(filter(str.isascii, " ".join(clean_tokens)))
        )
        assert row.padded.replace(" ", "") == row.text.replace(" ", "")
        assert row.is_idempotent and row.agrees and row.pads_alike
        assert all(
            may_contain
            for term, may_contain in zip(TERMS, row.may_hold)
            if term in row.training_tokens
        )


def test_cleans_very_long_tokens_and_whitespace_runs(spark):
    long_text = expr(
        "repeat('a', 1000000) || '@' || repeat(' ', 1000000) || repeat('b', 1000000 + int(id))"
    )
    assert evaluate(spark, length(text.denoise(long_text))) == 1_000_000
    assert evaluate(spark, length(text.trim(long_text))) == 3_000_001


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_timestamps_are_utc_regardless_of_session_time_zone(spark, zone):
    created_at = times.parse_created_at(lit("Wed Mar 08 02:18:24 -0700 2015"))
    dst_gap_timestamp = expr("timestamp_ntz'2015-03-08 02:30:01.5'")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, created_at) == datetime(2015, 3, 8, 2, 18, 24)
        assert evaluate(spark, times.utc_date(created_at)) == date(2015, 3, 8)
        assert evaluate(spark, times.utc_hour(created_at)) == datetime(2015, 3, 8, 2)
        assert evaluate(spark, times.as_utc(dst_gap_timestamp)) == datetime(
            2015, 3, 8, 2, 30, 1, 500_000
        )
        assert (
            evaluate(spark, times.batch_key(dst_gap_timestamp))
            == "USA-2015-03-08-02-30"
        )


@pytest.mark.parametrize(
    ("key", "allow_suffix", "expected"),
    [
        ("USA-2015-09-11-00-01", False, datetime(2015, 9, 11, 0, 1)),
        ("USA-2015-09-11-00-01-7", False, None),
        ("USA-2015-09-11-00-01-7", True, datetime(2015, 9, 11, 0, 1)),
        ("USA-2015-09-11-00-017", True, None),
        ("USA-2015-09-31-00-00", False, None),
        ("USA-2015-09-11-24-00", False, None),
        ("USA-2015-9-1-0-1", False, None),
    ],
)
def test_parse_batch_time(spark, key, allow_suffix, expected):
    assert evaluate(spark, times.parse_batch_time(lit(key), allow_suffix)) == expected


def test_bounding_box_intersection_includes_touching_places(spark):
    box = geo.Box.around([(3, 1), (1, 4), (2, 2)])
    rings = [[[3.0, 4.0], [9.0, 9.0]], [[3.1, 4.0]], [[0.0, 0.0], [9.0, 9.0]]]
    df = spark.createDataFrame(
        enumerate(map(place_of, rings)), f"id int, place {PLACE_TYPE}"
    )
    assert box == (1, 1, 3, 4)
    assert collect_sorted_tuples(
        df.where(geo.intersects_any(geo.envelope(geo.outer_ring()), [box])).select("id")
    ) == [(0,), (2,)]


def test_vector_arithmetic(spark):
    assert evaluate(spark, vectors.l2_normalize(vectors.vector_literal([3, -4]))) == [
        0.6,
        -0.8,
    ]
    assert evaluate(spark, vectors.l2_normalize(vectors.vector_literal([0, 0]))) == [
        0,
        0,
    ]
    assert (
        evaluate(spark, vectors.is_nonzero(vectors.vector_literal([0, -0.0]))) is False
    )
    assert evaluate(spark, vectors.norm_and_unit(vectors.vector_literal([3, 4]))) == {
        "norm": 5,
        "unit": [0.6, 0.8],
    }
    assert (
        evaluate(
            spark,
            vectors.cosine(
                vectors.vector_literal([2, 0]), vectors.vector_literal([3, 4])
            ),
        )
        == 0.6
    )
    assert (
        evaluate(
            spark,
            vectors.cosine(
                vectors.vector_literal([2, 0]), lit(None).cast("array<float>")
            ),
        )
        is None
    )
    axes = array(vectors.vector_literal([9, 0]), vectors.vector_literal([0, 3]))
    assert evaluate(spark, vectors.weighted_sum(axes, lit([2, -1]))) == [18, -3]
    assert evaluate(spark, vectors.weighted_sum(axes, lit([2, -1]), of_units=True)) == [
        2,
        -1,
    ]


def test_dictionary_maps_known_keys_and_returns_null_otherwise(spark):
    entries = {
        key: index
        for index, key in enumerate(
            ["", "é", 'a"\\', "x" * 100_000, *map(str, range(500))]
        )
    }
    keys = spark.createDataFrame(zip([*entries, "absent", None]), "key string")
    result = keys.select(
        "key", columns.dictionary(entries, IntegerType())(col("key")).alias("value")
    )
    assert dict(result.collect()) == {**entries, "absent": None, None: None}


def test_evaluate_once_prevents_inlining_expression_into_filter(spark):
    df = spark.range(9).withColumn(
        "digest", columns.evaluate_once(md5(col("id").cast("string")))
    )
    assert (
        get_physical_plan(df.where("digest > '1' AND digest < 'e'")).count("md5") == 1
    )
