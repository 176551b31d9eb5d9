"""Small edge-case input tables with nulls, duplicates, ties and malformed values.

All posts, accounts and links here, including the deliberately corrupted messages, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import message, make_point_place, place_of

WORDS = "coffee morning tea roast roasted the and happy sad running runs skies".split()
TAGS = [
    "#coffee",
    "#tea",
    "#am",
    "#roast",
    "#",
    "c#",
    "#café",
    *(f"#t{n}" for n in range(14)),
]
RAW_PIECES = [
    *WORDS,
    *TAGS[:9],
    *(
        "RT",
        "rt",
        "RT:",
        "@ann",
        "a@b",
        "&amp;",
        "http://link.example/1",
        "HTTP://X",
        "htétp",
        "RéT",
    ),
    *(
        ":)",
        ":)",
        ":(",
        "great:)",
        ":-)",
        ":):(",
        ":é)",
        "it's",
        "a=b!",
        "yes,",
        '"quoted"',
        "back\\slash\\",
    ),
    *(
        "Coffee",
        "COFFEE!",
        "cof.fee",
        "excited",
        "x80",
        "café",
        "\U0001f600",
        "zero\u200bwidth",
        "null",
        "...",
    ),
]
SEPARATORS = [" "] * 8 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\u00a0",
    "\u2028",
    "\u3000",
    "\x1c",
    "\x85",
]
TIMES = [
    *(
        f"Tue Aug {day} {hour:02d}:05:00 +0000 2015"
        for day in (18, 19, 20)
        for hour in (0, 9, 23)
    ),
    *(
        "Fri Aug 18 23:59:59 -0700 2015",
        "Mon Feb 30 10:15:00 +0000 2015",
        "Tue Aug 18 25:00:00 +0000 2015",
    ),
    *("2015-08-30T10:15:00Z", "Sun Aug 30 10:15", "", None),
]
PLACES = [
    *(
        make_point_place(-98.0, 38.0),
        make_point_place(-95.0, 38.0),
        make_point_place(-122.75, 37.8),
        make_point_place(-122.7501, 37.8),
    ),
    *(
        make_point_place(-68.449868, 42.716732),
        make_point_place(-68.4498, 42.7),
        make_point_place(2.0, 48.0),
    ),
    place_of([[-101.0, 37.0], [-101.0, 39.0], [-89.0, 39.0], [-89.0, 37.0]]),
    place_of(
        [[-101.0, 37.0], [-101.0, 39.0], [-89.0, 39.0], [-89.0, 37.0], [-101.0, 37.0]]
    ),
    place_of([[-170.0, 10.0], [-10.0, 70.0]]),
    place_of([[2.0, 44.0]], [[-90.0, 35.0]]),
    *(
        place_of([[-98.0, 38.0], point])
        for point in ([-98.0], [-98.0, None], None, [-98.0, 38.0, 1.0], [])
    ),
    *(
        place_of(),
        place_of([]),
        place_of(None),
        {"bounding_box": None},
        {"bounding_box": {"coordinates": None}},
        None,
    ),
]
NON_FINITE_PLACES = [
    make_point_place(float("nan"), 38.0),
    make_point_place(-98.0, float("inf")),
]
ENTITIES = [
    *(
        {"hashtags": [{"text": tag} for tag in tags]}
        for tags in (["Tea"], ["TEA", "tea", "Am"], ["ÉTÉ"], ["a_b"])
    ),
    *(
        {"hashtags": tags}
        for tags in (
            [],
            None,
            [None, {"text": "late"}],
            [{"text": None}],
            [{"text": ""}],
        )
    ),
    None,
]
WEIGHTS = [
    ("happy", 2, -1, 0),
    ("sad", 0, 2, 0),
    ("coffee", 1, 1, 0),
    (":)", 3, 0, 3),
    ("tea", -1, -1, -2),
]
NON_POST_MESSAGES = [
    *(
        "",
        " ",
        "42",
        "null",
        '"text"',
        "Too many connections",
        "{}",
        '{"limit":{"track":3}}',
        '{"id":null}',
    ),
    *(
        '{"delete":{"status":{"id":7}}}',
        f"[{message(1)}]",
        message(2)[:-1],
        message(3)[:20],
        message(4) + message(5),
    ),
    *(message(6) + " trailing", "{'id':8}"),
]


def build():
    rng = random.Random(7)

    def make_text(tokens, separators):
        num_tokens = rng.choice([0, 1, 3, 5, 8, 12])
        text = "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(num_tokens)
        )
        return rng.choice([text] * 8 + [text.strip(), " " + text, None])

    def make_post(places=PLACES):
        return {
            "id": 2**60 + rng.randrange(150),
            "text": make_text(RAW_PIECES, SEPARATORS),
            "lang": rng.choice(["en"] * 6 + ["EN", "en-gb", "", None]),
            "retweeted": rng.choice([False, False, False, True, None]),
            "created_at": rng.choice(TIMES),
            "entities": rng.choice(ENTITIES),
            "place": rng.choice(places[:3] * 4 + places),
        }

    def make_raw_message():
        fields = {
            name: value
            for name, value in make_post().items()
            if value is not None or rng.random() < 0.5
        }
        fields["user"] = {"id": 1, "lang": "xx"}
        return rng.choice([json.dumps(fields)] * 3 + [rng.choice(NON_POST_MESSAGES)])

    def make_stored_text():
        return make_text(
            WORDS * 3 + TAGS + ["The", "!", "Coffee", "\uffff", "\U0001f600"],
            SEPARATORS,
        )

    def make_vectors(terms):
        return [(term, [rng.gauss(0, 1) for _ in range(6)]) for term in terms]

    posts = [
        {**make_post(PLACES + NON_FINITE_PLACES), "user_id": rng.randrange(9)}
        for _ in range(400)
    ]
    posts.append(
        {
            **posts[0],
            "text": "x" * 20_000 + " coffee " + "y" * 20_000 + "@",
            "lang": "en",
        }
    )
    stored_posts = [
        (2**60 + rng.randrange(100, 400), make_stored_text(), rng.choice(TIMES))
        for _ in range(300)
    ]
    stored_posts += [(2**60 + 104, "coffee #am #am the", TIMES[0])] * 150

    capture_files = [
        f"USA-2015-09-{day}-{hour:02d}-00.txt"
        for day in ("06", "07", "11", "12")
        for hour in range(0, 24, 2)
    ]
    capture_files += [
        "USA-2015-09-31-00-00.txt",
        "USA-2015-09-12-23-00 (1+1%).txt",
        "USA-.txt",
    ]
    capture_files += ["usa-x.txt", "USA-x.txt.tmp"]
    capture_lines = [
        (name, line_no, make_raw_message())
        for name in capture_files
        for line_no in range(1, rng.choice([2, 5, 6, 19]))
    ]
    capture_lines = [
        row
        for row in capture_lines
        if row[0] not in (capture_files[3], capture_files[29])
    ]
    capture_lines += [
        (capture_files[3], 1, "{}"),
        (capture_files[29], 0, None),
        (capture_files[44], 40, None),
    ]
    corpus_files = [
        "USA-a.ptxt",
        "USA-b.ptxt",
        "USA-a.pPtxt",
        "USA-a.PTXT",
        "other.ptxt",
    ]
    corpus_lines = [
        (name, n, make_text(WORDS + TAGS[:3], [" ", "\t"]) or "")
        for name in corpus_files
        for n in range(1, 40)
    ]

    # The "tea" and "anti" vectors sum to zero. "#twin" and "#am" have the same cosine similarity to any vector.
    word_vectors = dict(
        make_vectors([*WORDS[:9], *TAGS, *(f"w{n}" for n in range(110))])
    )
    word_vectors |= {
        "anti": [-x for x in word_vectors["tea"]],
        "#twin": [2 * x for x in word_vectors["#am"]],
    }
    word_vectors |= {"sad": [0] * 6, "#t1": [0] * 6}
    city_vectors = {
        "big": list(word_vectors.items()),
        "one/half=a b": make_vectors(["coffee", "tea", "#only"]),
        "007": make_vectors(["tea", "#a", "#b"]),
        "cancels": [
            ("coffee", word_vectors["tea"]),
            ("morning", word_vectors["anti"]),
            ("#a", word_vectors["#am"]),
            ("#b", word_vectors["#twin"]),
        ],
    }
    request_terms = [
        None,
        [],
        [None],
        [""],
        ["coffee"],
        ["coffee", "coffee", "tea"],
        ["tea", "anti"],
    ]
    request_terms += [
        ["sad"],
        ["Coffee"],
        ["the"],
        ["two words", "#am", None],
        ["#twin", "c#", "#"],
        [":)", "unknown"],
    ]
    request_terms += [["#café", "CAFÉ", "café"], WORDS + TAGS]
    analogies = [
        ("tea", "#tea", "coffee"),
        ("tea", "tea", "tea"),
        ("tea", None, "the"),
        ("sad", "tea", "the"),
    ]
    analogies += [
        ("no", "tea", "the"),
        ("the", "tea", "anti"),
        ("coffee", "#coffee", "tea"),
    ]
    start_time = datetime(2015, 3, 8, 2, 29)

    return {
        "posts": posts + posts[:20] + [posts[1]] * 100,
        "feed_messages": [
            (3 * n + 5, start_time + timedelta(seconds=7.5 * n), make_raw_message())
            for n in reversed(range(500))
        ],
        "capture_lines": capture_lines[::-1],
        "stored_posts": stored_posts,
        "corpus_lines": corpus_lines,
        "requests": list(enumerate(request_terms)),
        "analogies": [(n, *analogy) for n, analogy in enumerate(analogies)],
        "word_vectors": list(word_vectors.items()),
        "city_vectors": [
            (city, *row) for city, rows in city_vectors.items() for row in rows
        ],
        "sentiment_weights": WEIGHTS,
        "state_centroids": [
            ("QB", 38.0, -100.0),
            ("QA", 38.0, -90.0),
            ("NA", 37.0, -120.0),
        ],
        "stop_words": [("the",), ("and",), ("it's",)],
    }
