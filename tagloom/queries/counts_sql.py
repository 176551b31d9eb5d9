"""DuckDB reference SQL for the queries in ``counts``."""

from tagloom.queries import shared_sql as sql

_STRICT_KIND = "CASE WHEN starts_with(term, '#') THEN 'hashtag' WHEN NOT contains(term, '#') THEN 'word' END"
_HAS_HASHTAG = "len(list_filter(tokens, lambda t: starts_with(t, '#'))) > 0"
_IS_WORD = "NOT contains(query, '#') AND query NOT IN (FROM stop_words)"
_COFFEE_POSTS = f"(FROM {sql.ENGLISH_CORPUS} WHERE list_contains(tokens, 'coffee'))"


def _pair_counts(posts: str, condition: str) -> str:
    return f"""(
        SELECT query, term, {_STRICT_KIND} AS kind, count(*) AS occurrences
        FROM (SELECT post, unnest(list_distinct(tokens)) AS query FROM {posts})
        JOIN (SELECT post, unnest(tokens) AS term FROM {posts}) USING (post)
        WHERE {condition} GROUP BY query, term)"""


def hashtag_lists(posts: str, condition: str) -> str:
    """Build SQL for the top hashtags of each token matching ``condition``, as ``query, term, occurrences, rank``."""
    counts = _pair_counts(posts, f"starts_with(term, '#') AND {condition}")
    return sql.top_per_key(counts, "query", "occurrences DESC, term", 10)


def _suggestions(posts: str, corpus: str) -> str:
    scores = f"""(
        SELECT post, term, CAST(sum(occurrences) AS BIGINT) AS score
        FROM (SELECT post, unnest(list_distinct(tokens)) AS query FROM {posts})
        JOIN {hashtag_lists(corpus, _IS_WORD)} USING (query) GROUP BY ALL)"""
    return sql.top_per_key(scores, "post", "score DESC, term", 10)


COOCCURRING_TERMS = f"""
    WITH {sql.STORED_CTE},
    counts AS (FROM {_pair_counts("stored", f"query IN {sql.REQUESTED_TERMS} AND term NOT IN (FROM stop_words)")}
               WHERE kind IS NOT NULL)
    SELECT query, kind, rank, term, occurrences FROM {sql.top_per_key("counts", "query, kind", "occurrences DESC, term", 10)}"""

TERMS_POSTED_WITH_COFFEE = f"""
    WITH counts AS (
        SELECT term, {_STRICT_KIND} AS kind, count(*) AS occurrences
        FROM (SELECT unnest(tokens) AS term FROM {_COFFEE_POSTS})
        WHERE term NOT IN (FROM stop_words) AND kind IS NOT NULL GROUP BY term)
    SELECT kind, rank, term, occurrences,
           CASE WHEN kind = 'hashtag' THEN 'https://twitter.com/hashtag/' || term[2:] END AS url
    FROM {sql.top_per_key("counts", "kind", "occurrences DESC, term", 10)}"""

TOP_HASHTAGS_PER_WORD = f"""
    WITH {sql.STORED_CTE},
    frequent AS (SELECT query, count(DISTINCT post) AS word_posts
                 FROM (SELECT post, unnest(tokens) AS query FROM stored) GROUP BY query HAVING count(*) >= 15)
    SELECT query AS word, rank, term AS hashtag, occurrences, word_posts
    FROM {hashtag_lists("stored", _IS_WORD)} JOIN frequent USING (query)"""

COFFEE_HASHTAGS_BY_STATE = f"""
    WITH counts AS (
        SELECT state, hashtag, count(*) AS occurrences
        FROM (SELECT state, unnest(tokens) AS hashtag FROM {sql.with_state(_COFFEE_POSTS)})
        WHERE starts_with(hashtag, '#') GROUP BY ALL)
    SELECT state, rank, hashtag, occurrences FROM {sql.top_per_key("counts", "state", "occurrences DESC, hashtag", 10)}"""

TOP_HASHTAGS_BY_STATE = f"""
    WITH counts AS (SELECT state, lower({sql.FIRST_HASHTAG}) AS hashtag, count(*) AS post_count
                    FROM {sql.with_state("posts")} WHERE hashtag <> '' GROUP BY ALL),
    lifts AS (SELECT *, (post_count / sum(post_count) OVER (PARTITION BY state))
                        / (sum(post_count) OVER (PARTITION BY hashtag) / sum(post_count) OVER ()) AS lift FROM counts)
    SELECT state, rank, hashtag, post_count, lift FROM {sql.top_per_key("lifts", "state", "post_count DESC, hashtag", 10)}"""

COUNT_BASED_SUGGESTIONS = f"""
    WITH {sql.STORED_CTE}, untagged AS (FROM stored WHERE NOT {_HAS_HASHTAG})
    SELECT id, coalesce(string_agg(term, ' ' ORDER BY rank), '') AS hashtags, coalesce(max(score), 0) AS best_score
    FROM untagged LEFT JOIN {_suggestions("untagged", "stored")} USING (post) GROUP BY post, id"""

COUNT_BASED_HIT_RATES = f"""
    WITH {sql.STORED_CTE}, tests AS (FROM stored WHERE id % 5 = 0 AND {_HAS_HASHTAG}),
    suggestions AS {_suggestions("tests", "(FROM stored WHERE id % 5 <> 0)")}
    {sql.hit_rates("tests", "suggestions")}"""
