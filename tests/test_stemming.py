"""Check the stemmer against stems derived from the published algorithm and a pure-Python reference implementation."""

import random

from tagloom.operators import stemming
from tagloom.queries.corpus import stem_corpus
from tests.helpers import read_stored_tokens, collect_sorted_tuples

KNOWN_STEMS = """
    skies:sky skis:ski dying:die gently:gentl early:earli news:news atlas:atlas innings:inning succeeds:succeed
    caresses:caress ties:tie cries:cri gas:gas this:this gaps:gap kiwis:kiwi census:census
    agreed:agre feed:feed hopping:hop hoping:hope luxuriated:luxuri sing:sing falling:fall troubled:troubl
    cry:cri by:by say:say happy:happi enjoying:enjoy yearly:year
    generously:generous generation:generat communism:communism arsenal:arsenal organization:organ
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori consolingly:consol conspicuously:conspicu conspiracy:conspiraci
    conspirators:conspir constables:constabl constancy:constanc knackeries:knackeri kneaded:knead knightly:knight
    knitting:knit knives:knive knocker:knocker relational:relat conditional:condit hopefulness:hope
    electricity:electr formative:format demonstrative:demonstr adoption:adopt controlling:control roll:roll
    analogies:analog sensibility:sensibl carelessly:careless
"""


def reference_stem(word):
    if (
        len(word) <= 2
        or word in stemming.INVARIANT_WORDS
        or word in stemming.IRREGULAR_STEMS
    ):
        return stemming.IRREGULAR_STEMS.get(word, word)
    marked = ""
    for letter in word:
        marked += (
            "Y" if letter == "y" and (not marked or marked[-1] in "aeiouy") else letter
        )
    word = marked

    def to_cv_pattern(letters):
        return "".join("v" if letter in "aeiouy" else "c" for letter in letters)

    def find_region_start(start):
        index = to_cv_pattern(word).find("vc", start)
        return len(word) if index < 0 else index + 2

    def ends_with_short_syllable(letters):
        return to_cv_pattern(letters) == "vc" or (
            to_cv_pattern(letters).endswith("cvc") and letters[-1] not in "wxY"
        )

    def split_longest_suffix(suffixes):
        suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
        return word.removesuffix(suffix), suffix

    r1 = next(
        (
            len(prefix)
            for prefix in stemming.SPECIAL_PREFIXES
            if word.startswith(prefix)
        ),
        find_region_start(0),
    )
    r2 = find_region_start(r1)

    base, suffix = split_longest_suffix(["sses", "ied", "ies", "us", "ss", "s"])
    if suffix in ("sses", "ied", "ies"):
        word = word[:-2] if suffix == "sses" or len(base) > 1 else word[:-1]
    elif suffix == "s" and "v" in to_cv_pattern(base[:-1]):
        word = base
    if word in stemming.INVARIANT_SINGULARS:
        return word

    base, suffix = split_longest_suffix(["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and "v" in to_cv_pattern(base):
        if base[-2:] in [2 * letter for letter in "bdfgmnprt"]:
            word = base[:-1]
        else:
            word = base + "e" * (
                base.endswith(("at", "bl", "iz"))
                or (len(base) == r1 and ends_with_short_syllable(base))
            )
    if len(word) > 2 and word[-1] in "yY" and to_cv_pattern(word)[-2] == "c":
        word = word[:-1] + "i"

    removals = dict.fromkeys(stemming.RESIDUAL_SUFFIXES, "")
    for replacements, region_start in (
        (stemming.COMPOUND_SUFFIXES, r1),
        (stemming.DERIVATIONAL_SUFFIXES, r1),
        (removals, r2),
    ):
        base, suffix = split_longest_suffix(replacements)
        in_region = suffix and len(base) >= (r2 if suffix == "ative" else region_start)
        if in_region and base[-1] in stemming.REQUIRED_PRECEDING_LETTERS.get(
            suffix, base[-1]
        ):
            word = base + replacements[suffix]

    base, suffix = split_longest_suffix(["e", "l"])
    if suffix == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not ends_with_short_syllable(base))
    ):
        word = base
    elif word.endswith("ll") and len(base) >= r2:
        word = base
    return word.replace("Y", "y")


def collect_stems(spark, words):
    return dict(
        stemming.stem_terms(spark.createDataFrame(zip(words), "term string")).collect()
    )


def test_known_stems(spark):
    expected = dict(pair.split(":") for pair in KNOWN_STEMS.split())
    assert collect_stems(spark, expected) == expected
    assert {word: reference_stem(word) for word in expected} == expected


def test_stems_match_reference_for_generated_words_with_multiple_suffixes(spark):
    rng = random.Random(3)
    suffixes = [
        *stemming.COMPOUND_SUFFIXES,
        *stemming.DERIVATIONAL_SUFFIXES,
        *stemming.RESIDUAL_SUFFIXES,
    ]
    suffixes += [
        "s",
        "ies",
        "sses",
        "ed",
        "eed",
        "eedly",
        "ing",
        "ingly",
        "y",
        "ly",
        "e",
        "ll",
        "",
    ] * 3
    words = {
        rng.choice(["", "", "", "y", *stemming.SPECIAL_PREFIXES])
        + "".join(rng.choices("aeiyybdlpstwxz", k=rng.randrange(1, 6)))
        + "".join(rng.choices(suffixes, k=rng.randrange(3)))
        for _ in range(30_000)
    }
    assert collect_stems(spark, words) == {word: reference_stem(word) for word in words}


def test_stem_corpus_preserves_rows_and_token_order_and_drops_hashtags(
    spark, data_dir, either_path
):
    def stem(token):
        return (
            reference_stem(token)
            if token.isascii() and token.isalpha() and token.islower()
            else token
        )

    stemmed = [
        (post_id, [stem(t) for t in tokens if "#" not in t])
        for post_id, tokens in read_stored_tokens(data_dir)
    ]
    expected = sorted(
        (post_id, " ".join(stems), len(stems)) for post_id, stems in stemmed
    )
    assert collect_sorted_tuples(stem_corpus(spark, data_dir)) == expected
