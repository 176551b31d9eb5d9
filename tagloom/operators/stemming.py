"""English stemming (Porter 2001, the classic "Porter2" definition) as column expressions.

Each distinct word is stemmed once, and the results are applied to the corpus as a lookup table.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    regexp_extract,
    regexp_replace,
    zip_with,
)

from tagloom.functions import hashtags
from tagloom.functions.columns import evaluate_once
from tagloom.operators.corpus import count_terms
from tagloom.operators.lookups import lookup_tokens
from tagloom.sources.workspace import checkpoint

# Word lists and suffix tables from the published algorithm. "Y" marks a y that acts as a consonant.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
INVARIANT_SINGULARS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
SPECIAL_PREFIXES = ("gener", "commun", "arsen")
COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()
# Suffixes that match only when preceded by one of these letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_THROUGH_SYLLABLE_PATTERN = ".*?[aeiouy][^aeiouy]|.*"
_BEFORE_R1_PATTERN = f"^(?>{'|'.join(SPECIAL_PREFIXES)}|{_THROUGH_SYLLABLE_PATTERN})"
_BEFORE_R2_PATTERN = f"{_BEFORE_R1_PATTERN}(?>{_THROUGH_SYLLABLE_PATTERN})"
_SHORT_SYLLABLE_END_PATTERN = "(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$"


def _build_case_expr(column: str, mapping: Mapping[str, str]) -> str:
    return (
        f"CASE {column} "
        + " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
        + " END"
    )


# Each step matches the longest of its suffixes and rewrites the word. In its SQL, `stem` is the current word and
# equals `base || suffix`; the suffix lies in region R1 or R2 if the length of `base` is at least `r1` or `r2`.
_PLURAL_STEP = (
    ("sses", "ied", "ies", "us", "ss", "s"),
    """CASE WHEN suffix = 'sses' THEN base || 'ss'
            WHEN suffix IN ('ied', 'ies') THEN base || if(length(base) > 1, 'i', 'ie')
            WHEN suffix = 's' AND base RLIKE '[aeiouy].' THEN base END""",
)
_LATER_STEPS = (
    (
        ("eed", "eedly", "ed", "edly", "ing", "ingly"),
        f"""CASE WHEN suffix LIKE 'eed%' THEN if(length(base) >= r1, base || 'ee', stem)
                 WHEN base NOT RLIKE '[aeiouy]' THEN stem
                 WHEN base RLIKE '(at|bl|iz)$' THEN base || 'e'
                 WHEN base RLIKE '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$' THEN left(base, length(base) - 1)
                 WHEN length(base) <= r1 AND base RLIKE '{_SHORT_SYLLABLE_END_PATTERN}' THEN base || 'e'
                 ELSE base END""",
    ),
    (("y", "Y"), "if(base RLIKE '.[^aeiouy]$', base || 'i', stem)"),
    (
        COMPOUND_SUFFIXES,
        f"if(length(base) >= r1, base || {_build_case_expr('suffix', COMPOUND_SUFFIXES)}, stem)",
    ),
    (
        DERIVATIONAL_SUFFIXES,
        f"if(length(base) >= if(suffix = 'ative', r2, r1), base || {_build_case_expr('suffix', DERIVATIONAL_SUFFIXES)}, stem)",
    ),
    (RESIDUAL_SUFFIXES, "if(length(base) >= r2, base, stem)"),
    (
        ("e", "l"),
        f"""CASE WHEN length(base) >= r2 AND (suffix = 'e' OR base LIKE '%l') THEN base
                 WHEN length(base) >= r1 AND suffix = 'e' AND base NOT RLIKE '{_SHORT_SYLLABLE_END_PATTERN}' THEN base END""",
    ),
)


def _apply_suffix_rule(
    words: DataFrame, suffixes: Iterable[str], rewrite_sql: str
) -> DataFrame:
    patterns = (
        (
            f"(?<=[{REQUIRED_PRECEDING_LETTERS[s]}]){s}"
            if s in REQUIRED_PRECEDING_LETTERS
            else s
        )
        for s in suffixes
    )
    return (
        words.withColumn(
            "suffix", regexp_extract("stem", f"({'|'.join(patterns)})$", 0)
        )
        .withColumn("base", expr("left(stem, length(stem) - length(suffix))"))
        .withColumn(
            "stem", expr(f"coalesce(if(suffix != '', {rewrite_sql}, NULL), stem)")
        )
    )


def stem_terms(words: DataFrame) -> DataFrame:
    """Return the ``stem`` of each ``term``. Terms must contain only the letters a to z."""
    marked = words.select(
        "term", regexp_replace("term", "(^|[aeiouy])y", "$1Y").alias("stem")
    )
    regions = {"r1": _BEFORE_R1_PATTERN, "r2": _BEFORE_R2_PATTERN}
    stemmed = marked.withColumns(
        {
            name: length(regexp_extract("stem", pattern, 0))
            for name, pattern in regions.items()
        }
    )
    stemmed = _apply_suffix_rule(stemmed, *_PLURAL_STEP).withColumn(
        "singular", col("stem")
    )
    for step in _LATER_STEPS:
        stemmed = _apply_suffix_rule(stemmed, *step)
    stem_sql = f"""CASE WHEN length(term) <= 2 OR term IN {INVARIANT_WORDS} THEN term
                    WHEN singular IN {INVARIANT_SINGULARS} THEN singular
                    ELSE coalesce({_build_case_expr("term", IRREGULAR_STEMS)}, replace(stem, 'Y', 'y')) END"""
    return stemmed.select("term", expr(stem_sql).alias("stem"))


def stem_tokens(corpus: DataFrame) -> DataFrame:
    """Drop tokens that contain ``#`` and stem those made only of a to z. Other tokens are left unchanged."""
    words = corpus.withColumn(
        "tokens", evaluate_once(F.filter("tokens", hashtags.is_word))
    )
    counts = checkpoint(count_terms(words))
    stem_lookup = checkpoint(stem_terms(counts.where(col("term").rlike(r"\A[a-z]+\z"))))

    def stem_or_token(token: Column, entry: Column) -> Column:
        return coalesce(entry["stem"], token)

    with_stems = lookup_tokens(
        words, col("tokens"), stem_lookup.where("stem != term"), "_stems", counts
    )
    return with_stems.withColumn(
        "tokens", zip_with("tokens", "_stems", stem_or_token)
    ).drop("_stems")
