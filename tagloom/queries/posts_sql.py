"""DuckDB reference SQL for the queries in ``posts``."""

from tagloom.queries import shared_sql as sql

FLAT_POSTS = f"""
    SELECT id, text, lang, retweeted, state, created_at, {sql.CREATION_TIME} AS time_obj,
           {sql.FIRST_HASHTAG} AS hashtag, smiley, frowney, smiley - frowney AS sent_val, sent_lab
    FROM {sql.with_emoticons(sql.with_state("posts"))}"""

LANGUAGE_SPLIT = "SELECT CASE WHEN lang = 'en' THEN 'match' ELSE 'rest' END AS side, id, lang, text FROM posts"

CONTINENTAL_POSTS = f"SELECT id, text FROM {sql.with_ring('posts')} WHERE lang = 'en' AND {sql.IN_CONTINENTAL_US}"

TRACKED_POSTS = f"SELECT id, text FROM {sql.with_ring('posts')} WHERE lang = 'en' AND {sql.SMILEY_OR_BAY_AREA}"

NON_NEUTRAL_ORIGINAL_POSTS = f"""
    SELECT id, text, smiley, frowney, sent_lab AS label,
           {sql.concat_tokens_containing("text", ":)")} AS smiley_tokens, {sql.concat_tokens_containing("text", ":(")} AS frowney_tokens
    FROM {sql.with_emoticons("posts")} WHERE NOT retweeted AND sent_lab <> 'net'"""

POST_STATES = f"SELECT id, longitude, latitude, state FROM {sql.with_state('posts')}"

_OUTER_WHITESPACE_PATTERN = r"^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"
TEXT_STAGES = f"""
    SELECT id, regexp_replace(coalesce(text, ''), '{_OUTER_WHITESPACE_PATTERN}', '', 'g') AS trimmed_text,
           {sql.denoised("text")} AS denoised_text, lower(denoised_text) AS orig_text,
           {sql.without_punctuation("orig_text")} AS bare_text,
           {sql.clean_text("text")} AS stored_text, trim(stored_text) AS corpus_text
    FROM posts"""

CORPUS_LINES = f"SELECT trim({sql.clean_text('text')}) AS line FROM posts"

_SYMBOL_PATTERN = r"""(["/\\|}{\[\]@^*+\-.`!?=])"""
PADDED_TEXTS = rf"""
    SELECT id, replace(regexp_replace({sql.denoised("text")}, '{_SYMBOL_PATTERN}', ' \1 ', 'g'), '''', '  ''  ') AS padded_text
    FROM posts"""

TEXTS_WITHOUT_NOISE_TOKENS = f"""
    SELECT id, {sql.ascii_only(sql.join_strings("kept"))} AS text, CAST(len(tokens) - len(kept) AS INTEGER) AS dropped
    FROM (SELECT id, {sql.tokens("text")} AS tokens,
                 list_filter(tokens, lambda t: NOT regexp_matches(t, 'xe|xf|x8|xc')) AS kept FROM posts)"""

LENGTH_COUNTS = f"""
    SELECT stage, CAST(length(text) AS INTEGER) AS text_len, count(*) AS post_count
    FROM (SELECT 'raw' AS stage, coalesce(text, '') AS text FROM posts
          UNION ALL SELECT 'denoised', {sql.denoised("text")} FROM posts)
    GROUP BY ALL"""

EXTRACTED_HASHTAGS = f"""
    SELECT id, {sql.join_strings("tags")} AS hashtags, CAST(len(tags) AS INTEGER) AS hashtag_count,
           {sql.FIRST_HASHTAG} AS first_hashtag
    FROM (SELECT *, list_filter({sql.tokens("text")}, lambda t: contains(t, '#')) AS tags FROM posts)"""

TEXTS_WITH_FIRST_HASHTAG = f"""
    SELECT id, {sql.without_punctuation(f"lower({sql.denoised('text')})")}
               || coalesce(' #' || lower(nullif({sql.FIRST_HASHTAG}, '')), '') AS text
    FROM posts"""
