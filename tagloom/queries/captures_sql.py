"""DuckDB reference SQL for the queries in ``captures``."""

from tagloom.queries import shared_sql as sql

_CAPTURE_FILES = f"""(
    SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS position, file_name[:-5] AS batch_key,
           {sql.BATCH_TIME} AS batch_time,
           CASE WHEN batch_time IS NULL THEN 'bad_name' WHEN batch_time <= TIMESTAMP '2015-09-11' THEN 'too_old'
                WHEN position % 15 <> 0 THEN 'sampled_out' END AS skip_reason
    FROM (SELECT DISTINCT file_name FROM capture_lines WHERE file_name LIKE 'USA-%.txt'))"""

CAPTURE_BATCHES = f"""
    WITH kept AS (SELECT *, row_number() OVER (ORDER BY message_no) - 1 AS place_in_feed
                  FROM {sql.ENGLISH_FEED} WHERE {sql.IN_CONTINENTAL_US})
    SELECT message_no, place_in_feed // 5000 + 1 AS batch_no, CAST(place_in_feed % 5000 + 1 AS INTEGER) AS line_no,
           strftime(first(received_at) OVER (PARTITION BY batch_no ORDER BY message_no),
                    'USA-%Y-%m-%d-%H-%M') AS batch_key
    FROM kept"""

BATCH_LISTING = f"SELECT * FROM {_CAPTURE_FILES}"

CAPTURE_RECORDS = f"""
    SELECT file_name[:-5] AS batch_key, {sql.BATCH_TIME} AS batch_time, id, text, lang, retweeted, created_at,
           CAST(coalesce(len(entities.hashtags), 0) AS INTEGER) AS hashtag_count,
           CAST(coalesce(len(place.bounding_box.coordinates[1]), 0) AS INTEGER) AS ring_points
    FROM {sql.CAPTURED_RECORDS}"""

ALL_CLEANED_POSTS = f"""
    SELECT file_name[:-5] AS batch_key, id, created_at, lower({sql.denoised("text")}) AS orig_text,
           {sql.clean_text("text")} AS stored_text, trim(stored_text) AS corpus_text
    FROM {sql.CAPTURED_POSTS}"""

RECENT_CLEANED_POSTS = f"""
    {ALL_CLEANED_POSTS} WHERE file_name IN (SELECT file_name FROM {_CAPTURE_FILES} WHERE skip_reason IS NULL)"""

STORED_POSTS_AFTER_APPEND = f"""
    SELECT id, text, created_at FROM stored_posts
    UNION ALL
    SELECT id, {sql.clean_text("text")}, created_at FROM {sql.CAPTURED_POSTS}
    WHERE {sql.BATCH_TIME} > TIMESTAMP '2015-09-07'"""

STORED_POSTS_AFTER_UPSERT = f"""
    WITH incoming AS (SELECT id, {sql.clean_text("text")} AS text, created_at FROM posts)
    SELECT id, text, created_at FROM stored_posts WHERE id NOT IN (SELECT id FROM posts)
    UNION ALL
    SELECT id, text, created_at FROM {sql.top_per_key("incoming", "id", "length(text) DESC, text, created_at NULLS LAST", 1)}"""

STORED_POSTS_AFTER_PRUNING = f"""
    WITH loaded AS (
        SELECT id, text, created_at FROM stored_posts
        UNION ALL
        SELECT id, {sql.clean_text("text")}, created_at FROM {sql.ENGLISH_FEED} WHERE {sql.IN_CONTINENTAL_US}),
    notices AS (
        SELECT (CASE WHEN json_valid(message) THEN message END) -> '$.delete.status.id' AS id FROM feed_messages),
    deleted AS (SELECT TRY_CAST(id AS BIGINT) AS id FROM notices WHERE json_type(id) IN ('BIGINT', 'UBIGINT'))
    SELECT * FROM loaded ANTI JOIN deleted USING (id)
    WHERE coalesce({sql.CREATION_TIME} > TIMESTAMP '2015-08-17', true)"""

BATCH_STATUSES = f"""
    WITH lines AS (SELECT file_name, count(line) AS line_count FROM capture_lines GROUP BY ALL),
    found AS (SELECT file_name, count(*) AS found FROM {sql.CAPTURED_POSTS} GROUP BY ALL)
    SELECT file_name, position, batch_time, line_count, coalesce(found.found, 0) AS post_count,
           coalesce(skip_reason, CASE WHEN line_count = 0 THEN 'empty' WHEN post_count = 0 THEN 'failed'
                                      ELSE 'processed' END) AS status
    FROM {_CAPTURE_FILES} JOIN lines USING (file_name) LEFT JOIN found USING (file_name)"""

BATCH_CENTERS = f"""
    SELECT file_name, count(*) OVER (PARTITION BY file_name) AS post_count, id AS center_id, created_at AS time_center
    FROM {sql.CAPTURED_POSTS}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 = post_count // 2"""

COMBINED_CORPORA = """
    SELECT 'USAcombined' AS corpus, line FROM corpus_lines WHERE file_name LIKE 'USA-%.ptxt'
    UNION ALL
    SELECT 'USAcombinedOrig', line FROM corpus_lines WHERE file_name LIKE 'USA-%.pPtxt'"""

BATCH_TEXT_LINES = f"""
    WITH numbered AS (
        SELECT file_name[:-5] AS batch_key, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS number, text
        FROM {sql.CAPTURED_POSTS})
    SELECT batch_key || '.pPtxt' AS file_name, number AS line_no, lower({sql.denoised("text")}) AS line FROM numbered
    UNION ALL
    SELECT batch_key || '.ptxt', number, trim({sql.clean_text("text")}) FROM numbered"""

HASHTAG_LIFTS = f"""
    WITH counted AS (
        SELECT tag, count(*) AS entries, count(*) FILTER (batch_time > TIMESTAMP '2015-09-11') AS recent_entries
        FROM (SELECT unnest({sql.tokens(sql.clean_text("text"))}) AS tag, {sql.BATCH_TIME} AS batch_time
              FROM {sql.CAPTURED_POSTS})
        WHERE contains(tag, '#') AND batch_time > TIMESTAMP '2015-08-17' GROUP BY tag)
    SELECT *, recent_entries / nullif(sum(recent_entries) OVER (), 0) / (entries / sum(entries) OVER ()) AS lift
    FROM counted"""

CORPUS_SENTENCES = f"""
    SELECT file_name, {sql.join_strings(sql.tokens("line"))} AS text,
           CAST(len({sql.tokens("line")}) AS INTEGER) AS token_count
    FROM corpus_lines WHERE file_name LIKE 'USA-%.ptxt'"""
