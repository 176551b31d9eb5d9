"""DuckDB SQL reference implementations of the queries in ``search``."""

from tagloom.queries import shared_sql as sql

HASHTAG_INDEX = f"""
    WITH {sql.STORED_CTE}
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY id, text) AS entry_no, id, text FROM {sql.INDEX_ENTRIES}"""

HASHTAG_LOOKUPS = f"""
    WITH {sql.STORED_CTE}
    SELECT request_id, tag, slot, id, text
    FROM (SELECT DISTINCT request_id, unnest(terms) AS tag FROM requests) JOIN {sql.SHORT_INDEX} USING (tag)"""

INDEX_GROWTH = f"""
    WITH {sql.STORED_CTE}
    SELECT tag, count(*) FILTER (is_old) AS old_entries, count(*) FILTER (NOT is_old) AS new_entries,
           min(id) AS first_id, max(id) AS last_id
    FROM (SELECT unnest(tokens) AS tag, id, true AS is_old FROM stored
          UNION ALL SELECT unnest(tokens), id, false FROM {sql.ENGLISH_CORPUS})
    WHERE contains(tag, '#') GROUP BY tag"""

SEARCH_HITS = f"""
    WITH {sql.STORED_CTE}
    SELECT term, row_number() OVER (PARTITION BY term ORDER BY id, text) AS hit_no, id, text,
           count(*) OVER (PARTITION BY term) AS hit_count
    FROM (SELECT unnest(list_distinct(tokens)) AS term, id, text FROM stored) JOIN {sql.REQUESTED_TERMS} USING (term)"""

TOPIC_DIGESTS = f"""
    SELECT term, count(hit_no) AS hit_count,
           coalesce(string_agg(text || ' . ', '' ORDER BY hit_no) FILTER (hit_no <= 30), '') AS digest
    FROM {sql.REQUESTED_TERMS} LEFT JOIN ({SEARCH_HITS}) USING (term) GROUP BY term"""
