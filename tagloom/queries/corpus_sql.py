"""DuckDB reference SQL for the queries in ``corpus``."""

from tagloom.queries import shared_sql as sql

_TOKEN_ROWS = "(SELECT *, CAST(unnest(range(len(tokens))) AS INTEGER) AS position, unnest(tokens) AS token FROM stored)"

TEXTS_WITHOUT_STOP_WORDS = f"""
    WITH {sql.STORED_CTE}
    SELECT id, {sql.join_strings("kept")} AS text, CAST(len(tokens) - len(kept) AS INTEGER) AS removed
    FROM (SELECT *, list_filter(tokens, lambda t: NOT list_contains(stops, t)) AS kept
          FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM stored))"""

VOCABULARY = f"""
    WITH {sql.STORED_CTE}
    SELECT term, {sql.TERM_KIND} AS kind, occurrences, post_count,
           row_number() OVER (ORDER BY occurrences DESC, term) AS rank,
           least(1, sqrt(1e-5 / (occurrences / sum(occurrences) OVER ()))) AS keep_probability
    FROM (SELECT token AS term, count(*) AS occurrences, count(DISTINCT post) AS post_count
          FROM {_TOKEN_ROWS} GROUP BY ALL HAVING count(*) >= 15)"""

TOKENS_OF_MATCHING_POSTS = f"""
    WITH {sql.STORED_CTE} SELECT id, position, token FROM {_TOKEN_ROWS} WHERE list_contains(tokens, 'coffee')"""

TOKENS_WITH_SUBSTRING = f"""
    WITH {sql.STORED_CTE} SELECT id, position, token FROM {_TOKEN_ROWS} WHERE contains(token, 'roast')"""
