"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They reimplement every rule without importing the Spark code, so the two implementations stay independent.
"""


def tokens(text: str) -> str:
    whitespace_pattern = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"list_filter(regexp_split_to_array(coalesce({text}, ''), '{whitespace_pattern}'), lambda w: w <> '')"


def join_strings(items: str, separator: str = " ") -> str:
    return f"coalesce(list_aggregate({items}, 'string_agg', '{separator}'), '')"


def ascii_only(text: str) -> str:
    return rf"regexp_replace({text}, '[^\x00-\x7f]', '', 'g')"


def denoised(text: str) -> str:
    is_noise = "t = 'RT' OR contains(t, 'http') OR contains(t, '@') OR contains(t, '&')"
    return ascii_only(
        join_strings(f"list_filter({tokens(text)}, lambda t: NOT ({is_noise}))")
    )


def without_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def clean_text(text: str) -> str:
    punctuation = "\"/\\|}{[]@^*+-.,`)(:;''"
    normalized = f"regexp_replace(translate(lower({denoised(text)}), '{punctuation}', ''), ' +', ' ', 'g')"
    return rf"regexp_replace({normalized}, '([!?=])', ' \1 ', 'g')"


def concat_tokens_containing(text: str, substring: str) -> str:
    return join_strings(
        f"list_filter({tokens(text)}, lambda t: contains(t, '{substring}'))", ""
    )


def top_per_key(
    source: str, keys: str, order_by: str, limit: int, rank_column: str = "rank"
) -> str:
    row_number = (
        f"CAST(row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS INTEGER)"
    )
    return f"(SELECT *, {row_number} AS {rank_column} FROM {source} QUALIFY {rank_column} <= {limit})"


def parse_json_objects(source: str, column: str) -> str:
    """Select the rows whose ``column`` is a JSON object and parse it into post fields."""
    post_schema = """{"id": "BIGINT", "text": "VARCHAR", "lang": "VARCHAR", "retweeted": "BOOLEAN", "created_at": "VARCHAR",
        "entities": {"hashtags": [{"text": "VARCHAR"}]}, "place": {"bounding_box": {"coordinates": [[["DOUBLE"]]]}}}"""
    return f"""(
        SELECT * EXCLUDE (document), json_type(document, '$.id') IN ('BIGINT', 'UBIGINT') AS is_post,
               unnest(json_transform(document, '{post_schema}'))
        FROM (SELECT *, CASE WHEN json_valid({column}) THEN {column} END AS document FROM {source})
        WHERE json_type(document) = 'OBJECT')"""


def with_ring(source: str) -> str:
    """Add ``xs`` and ``ys``, the coordinates of the bounding box's first ring, or null if it is malformed."""
    is_valid_point = "len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2])"
    first_ring = "place.bounding_box.coordinates[1]"
    return f"""(
        SELECT *, list_transform(ring, lambda p: p[1]) AS xs, list_transform(ring, lambda p: p[2]) AS ys
        FROM (SELECT *, CASE WHEN len({first_ring}) > 0 AND len(list_filter({first_ring}, lambda p: {is_valid_point})) = len({first_ring})
                             THEN {first_ring} END AS ring FROM {source}))"""


def intersects_box(west: float, south: float, east: float, north: float) -> str:
    return f"""(list_min(xs) <= {east}e0 AND list_max(xs) >= {west}e0
        AND list_min(ys) <= {north}e0 AND list_max(ys) >= {south}e0)"""


def with_state(source: str) -> str:
    distance = (
        "abs(c.longitude - located.longitude) + abs(c.latitude - located.latitude)"
    )
    return f"""(
        SELECT *, coalesce((SELECT c.state FROM state_centroids c WHERE located.longitude IS NOT NULL
                            ORDER BY {distance}, c.state LIMIT 1), 'ZZ') AS state
        FROM (SELECT *, list_reduce(xs, lambda a, b: a + b) / len(xs) AS longitude,
                     list_reduce(ys, lambda a, b: a + b) / len(ys) AS latitude FROM {with_ring(source)}) located)"""


def with_emoticons(source: str) -> str:
    """Denoise ``text`` and add ``smiley``, ``frowney`` and ``sent_lab``."""
    return f"""(
        SELECT *, length({concat_tokens_containing("text", ":)")}) // 2 AS smiley,
               length({concat_tokens_containing("text", ":(")}) // 2 AS frowney,
               CASE WHEN smiley > frowney THEN 'pos' WHEN smiley < frowney THEN 'neg' ELSE 'net' END AS sent_lab
        FROM (SELECT * REPLACE ({denoised("text")} AS text) FROM {source}))"""


def with_prediction(source: str) -> str:
    """Add the supplied classifier's three scores and ``label``."""
    score_columns = ", ".join(
        f"CAST(coalesce(sum({label}_weight), 0) AS BIGINT) AS {label}_score"
        for label in ("pos", "neg", "net")
    )
    return f"""(
        WITH input AS MATERIALIZED (SELECT *, row_number() OVER () AS input_row FROM {source}),
        terms AS (SELECT input_row, unnest({tokens("lower(text)")} || [NULL]) AS term FROM input),
        scores AS (SELECT input_row, {score_columns} FROM terms LEFT JOIN sentiment_weights USING (term) GROUP BY input_row)
        SELECT *, CASE WHEN net_score >= pos_score AND net_score >= neg_score THEN 'net'
                       WHEN pos_score >= neg_score THEN 'pos' ELSE 'neg' END AS label
        FROM input JOIN scores USING (input_row))"""


def label_counts(label_column: str) -> str:
    return ", ".join(
        f"count(*) FILTER ({label_column} = '{label}') AS {label}"
        for label in ("pos", "neg", "net")
    )


def hit_rates(test_posts: str, suggestions: str) -> str:
    """Compute the hit rate at k = 1, 5 and 10 from ``test_posts(post, tokens)`` and ``suggestions(post, term, rank)``."""
    return f"""
        SELECT *, hits / nullif(test_posts, 0) AS hit_rate
        FROM (SELECT k, (SELECT count(*) FROM {test_posts}) AS test_posts,
                     (SELECT count(DISTINCT post) FROM {test_posts} JOIN {suggestions} USING (post)
                      WHERE rank <= k AND list_contains(tokens, term)) AS hits
              FROM (VALUES (1), (5), (10)) cutoffs(k))"""


OVERALL_LABEL = "CASE WHEN pos >= neg THEN 'Positive :)' ELSE 'Negative :(' END"
TERM_KIND = "CASE WHEN contains(term, '#') THEN 'hashtag' ELSE 'word' END"
FIRST_HASHTAG = "coalesce(entities.hashtags[1].text, '')"
CREATION_TIME = r"""
    CASE WHEN regexp_full_match(created_at, '[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
         THEN try_strptime(created_at[5:20] || created_at[27:], '%b %d %H:%M:%S %Y') END"""
IN_CONTINENTAL_US = f"""({intersects_box(-126.815871, 32.133527, -84.793685, 48.365264)}
    OR {intersects_box(-100.035939, 25.379009, -71.457544, 41.044785)}
    OR {intersects_box(-90.807590, 28.809587, -68.449868, 42.716732)})"""
SMILEY_OR_BAY_AREA = f"(list_contains({tokens('text')}, ':)') OR {intersects_box(-122.75, 36.8, -121.75, 37.8)})"

#: The stored posts with a row number (``post``), their ``tokens``, and the space-joined tokens as ``text``.
STORED_CTE = f"""stored AS MATERIALIZED (
    SELECT row_number() OVER () AS post, id, tokens, {join_strings("tokens")} AS text
    FROM (SELECT id, {tokens("text")} AS tokens FROM stored_posts))"""
INDEX_ENTRIES = "(FROM (SELECT unnest(tokens) AS tag, id, text FROM stored) WHERE contains(tag, '#'))"
_COUNTED_ENTRIES = (
    f"(SELECT *, count(*) OVER (PARTITION BY tag) AS entry_count FROM {INDEX_ENTRIES})"
)
SHORT_INDEX = top_per_key(_COUNTED_ENTRIES, "tag", "id, text", 2, "slot")
REQUESTED_TERMS = "(SELECT DISTINCT term FROM (SELECT unnest(terms) AS term FROM requests) WHERE term IS NOT NULL)"
ENGLISH_CORPUS = (
    f"(SELECT *, {tokens(clean_text('text'))} AS tokens FROM posts WHERE lang = 'en')"
)
CAPTURED_RECORDS = parse_json_objects(
    "(FROM capture_lines WHERE file_name LIKE 'USA-%.txt')", "line"
)
CAPTURED_POSTS = f"(FROM {CAPTURED_RECORDS} WHERE is_post)"
ENGLISH_FEED = with_ring(
    f"(FROM {parse_json_objects('feed_messages', 'message')} WHERE is_post AND lang = 'en')"
)
BATCH_TIME = r"""
    CASE WHEN regexp_full_match(file_name, 'USA-\d{4}(-\d\d){4}\.txt')
         THEN try_strptime(file_name, 'USA-%Y-%m-%d-%H-%M.txt') END"""
