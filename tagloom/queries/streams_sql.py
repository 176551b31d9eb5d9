"""DuckDB SQL reference implementations of the queries in ``streams``, after all input has been processed."""

import string

from tagloom.queries import shared_sql as sql
from tagloom.queries.counts_sql import hashtag_lists


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


FIRST_TRACKED_MESSAGES = f"""
    SELECT message_no, id, message FROM {sql.ENGLISH_FEED} WHERE {sql.SMILEY_OR_BAY_AREA}
    ORDER BY message_no LIMIT 75"""

INGESTED_POSTS = (
    f"SELECT id, {sql.clean_text('text')} AS text, created_at FROM {sql.CAPTURED_POSTS}"
)

KEYWORD_COUNTS = f"""
    SELECT keyword, count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (SELECT unnest(list_distinct({sql.tokens(_ascii_lower("text"))})) AS keyword, received_at
          FROM {sql.ENGLISH_FEED})
    WHERE keyword IN (SELECT {_ascii_lower("term")} FROM {sql.REQUESTED_TERMS}) GROUP BY keyword"""

HOURLY_TOP_HASHTAGS = f"""
    WITH counts AS (
        SELECT date_trunc('hour', {sql.CREATION_TIME}) AS hour_start, lower({sql.FIRST_HASHTAG}) AS hashtag,
               count(*) AS post_count
        FROM posts WHERE hashtag <> '' AND hour_start IS NOT NULL GROUP BY ALL)
    SELECT hour_start, rank, hashtag, post_count
    FROM {sql.top_per_key("counts", "hour_start", "post_count DESC, hashtag", 10)}"""

SENTIMENT_BY_STATE = f"""
    SELECT state, {sql.label_counts("label")}, {sql.OVERALL_LABEL} AS overall
    FROM {sql.with_prediction(sql.with_emoticons(sql.with_state("posts")))} GROUP BY state"""

SHORT_INDEX = f"WITH {sql.STORED_CTE} SELECT tag, slot, id, text, entry_count FROM {sql.SHORT_INDEX}"

REQUESTED_HASHTAG_LISTS = f"""
    WITH {sql.STORED_CTE}
    SELECT query, rank, term AS hashtag, occurrences FROM {hashtag_lists("stored", f"query IN {sql.REQUESTED_TERMS}")}"""
