"""Brute-force DuckDB reference SQL for the queries that have exactly one correct result."""

# Connected components: label each node in ``links`` with the smallest node ID reachable from it.
_COMPONENTS_CTE = """
reach(node, other) AS (
    SELECT node, other FROM links UNION SELECT reach.node, links.other FROM reach JOIN links ON reach.other = links.node
),
components AS (SELECT node, least(node, min(other)) AS component FROM reach GROUP BY node)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON vec_id = node
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT node, other FROM overlap JOIN sizes a ON a.doc_id = node JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON doc_id = node
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, position AS opening, lead(position, 2) OVER down AS closing,
        [line, lead(line) OVER down, lead(line, 2) OVER down] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW down AS (PARTITION BY doc_id ORDER BY position) QUALIFY closing IS NOT NULL
),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, opening) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(opening, closing)) AS position, true AS removed FROM later),
rests AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL), '') AS text,
        count(removed) AS removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, position) GROUP BY doc_id
)
SELECT doc_id, rests.text, coalesce(removed_lines, 0) AS removed_lines FROM documents LEFT JOIN rests USING (doc_id)
"""

_WORDS_EXPR = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS names
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(found.items, 0) AS n_items,
    sha256(coalesce(names, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
