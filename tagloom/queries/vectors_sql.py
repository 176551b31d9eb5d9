"""DuckDB SQL reference implementations of the queries in ``vectors``, using brute-force similarity search."""

from tagloom.queries import shared_sql as sql
from tagloom.queries.counts_sql import hashtag_lists

_COSINE = "round(list_cosine_similarity(target, unit_vector), 12)"


def _normalize_vectors(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (vector), list_transform(vector, lambda x: x::DOUBLE / if(norm > 0, norm, 1)) AS unit_vector
        FROM (SELECT *, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm FROM {table}))"""


def _target_vectors(term_vectors: str, key: str) -> str:
    """Sum ``unit_vector`` per ``key`` as ``target``, dropping keys whose sum is effectively zero."""
    return f"""(
        SELECT {key}, list(total ORDER BY axis) AS target
        FROM (SELECT {key}, axis, sum(x) AS total
              FROM (SELECT {key}, unnest(range(len(unit_vector))) AS axis, unnest(unit_vector) AS x FROM {term_vectors})
              GROUP BY ALL)
        GROUP BY {key} HAVING sqrt(sum(total * total)) > 1e-10)"""


def _nearest_terms(queries: str, key: str, condition: str, limit: int) -> str:
    """For each ``key, terms`` row, rank the ``limit`` nearest in-vocabulary terms that satisfy ``condition``."""
    term_vectors = (
        f"(SELECT {key}, unnest(terms) AS term FROM {queries}) JOIN known USING (term)"
    )
    scored_terms = f"""(
        SELECT {key}, term, {sql.TERM_KIND} AS kind, {_COSINE} AS similarity
        FROM {queries} JOIN {_target_vectors(term_vectors, key)} USING ({key}) JOIN known ON {condition})"""
    return sql.top_per_key(scored_terms, key, "similarity DESC, term", limit)


def _top_per_kind(candidates: str, key: str) -> str:
    return sql.top_per_key(
        f"(SELECT * RENAME (rank AS place_in_pool) FROM {candidates})",
        f"{key}, kind",
        "place_in_pool",
        10,
    )


def _post_suggestions(posts: str) -> str:
    post_terms = f"""(
        SELECT post, list(term) AS terms FROM (SELECT post, unnest(tokens) AS term FROM {posts})
        WHERE NOT contains(term, '#') AND term NOT IN (FROM stop_words) GROUP BY post)"""
    return _nearest_terms(post_terms, "post", "contains(term, '#')", 10)


_NATIONAL_VECTORS_CTE = (
    f"known AS MATERIALIZED (FROM {_normalize_vectors('word_vectors')} WHERE norm > 0)"
)
_CITY_VECTORS_CTE = (
    f"known AS MATERIALIZED (FROM {_normalize_vectors('city_vectors')} WHERE norm > 0)"
)
_RECOMMENDATIONS = _top_per_kind(
    _nearest_terms("requests", "request_id", "NOT list_contains(terms, term)", 100),
    "request_id",
)

UNIT_VECTORS = f"SELECT model_key, term, norm, unit_vector FROM {_normalize_vectors('city_vectors')}"

NEAREST_TERMS = f"WITH {_NATIONAL_VECTORS_CTE} SELECT request_id, kind, rank, term, similarity FROM {_RECOMMENDATIONS}"

ANALOGY_ANSWERS = f"""
    WITH {_NATIONAL_VECTORS_CTE},
    targets AS MATERIALIZED (
        SELECT analogies.*,
               list_transform(list_zip(x.unit_vector, b.unit_vector, a.unit_vector),
                              lambda v: v[1] + v[2] - v[3]) AS target
        FROM analogies JOIN known a ON a.term = term_a JOIN known b ON b.term = term_b JOIN known x ON x.term = term_x),
    scored AS (SELECT question_id, term, {_COSINE} AS similarity
               FROM targets JOIN known ON term NOT IN (term_a, term_b, term_x)
               WHERE list_dot_product(target, target) > 1e-20)
    SELECT question_id, term AS answer, similarity
    FROM analogies LEFT JOIN {sql.top_per_key("scored", "question_id", "similarity DESC, term", 1)} USING (question_id)"""

ANALOGY_ACCURACY = f"""
    WITH asked AS (
        SELECT *, CASE WHEN term_x IS NULL THEN 'other' WHEN term_b = '#' || term_a THEN 'hashtag'
                       WHEN starts_with(term_b, term_a) AND term_b <> term_a THEN '-' || term_b[length(term_a) + 1:]
                       ELSE 'other' END AS relation,
               CASE relation WHEN 'hashtag' THEN '#' || term_x WHEN 'other' THEN NULL
                    ELSE term_x || relation[2:] END AS expected
        FROM analogies JOIN ({ANALOGY_ANSWERS}) USING (question_id)),
    judged AS (
        SELECT *, answer IS NOT NULL AND expected IN (SELECT term FROM {_normalize_vectors("word_vectors")} WHERE norm > 0)
               AS counts FROM asked)
    SELECT relation, count(*) AS questions, count(*) FILTER (counts) AS scored,
           count(*) FILTER (counts AND answer = expected) AS correct, correct / nullif(scored, 0) AS accuracy,
           avg(similarity) FILTER (counts) AS mean_similarity
    FROM judged GROUP BY relation"""

NEAREST_TERMS_BY_CITY = f"""
    WITH {_CITY_VECTORS_CTE},
    scored AS (SELECT model_key, term, {sql.TERM_KIND} AS kind, {_COSINE} AS similarity
               FROM {_target_vectors("(FROM known WHERE term IN ('coffee', 'morning'))", "model_key")}
               JOIN known USING (model_key) WHERE term NOT IN ('coffee', 'morning'))
    SELECT model_key, kind, rank, term, similarity
    FROM {_top_per_kind(sql.top_per_key("scored", "model_key", "similarity DESC, term", 100), "model_key")}"""

HASHTAGS_WITH_EXAMPLES = f"""
    WITH {_NATIONAL_VECTORS_CTE}, {sql.STORED_CTE}, short_index AS {sql.SHORT_INDEX}
    SELECT request_id, rank, term AS hashtag, similarity, 'https://twitter.com/hashtag/' || term[2:] AS url,
           coalesce(one.entry_count, 0) AS entry_count, one.text AS example_1, two.text AS example_2
    FROM {_RECOMMENDATIONS}
    LEFT JOIN short_index one ON one.tag = term AND one.slot = 1
    LEFT JOIN short_index two ON two.tag = term AND two.slot = 2
    WHERE kind = 'hashtag'"""

VECTOR_SUGGESTIONS = f"""
    WITH {_NATIONAL_VECTORS_CTE}, {sql.STORED_CTE}, untagged AS (FROM stored WHERE NOT contains(text, '#'))
    SELECT id, coalesce(string_agg(term, ' ' ORDER BY rank), '') AS hashtags, max(similarity) AS best_similarity
    FROM untagged LEFT JOIN {_post_suggestions("untagged")} USING (post) GROUP BY post, id"""

VECTOR_HIT_RATES = f"""
    WITH {_NATIONAL_VECTORS_CTE}, {sql.STORED_CTE}, tests AS (FROM stored WHERE contains(text, '#')),
    suggestions AS MATERIALIZED {_post_suggestions("tests")}
    {sql.hit_rates("tests", "suggestions")}"""

RECOMMENDER_AGREEMENT = f"""
    WITH {_NATIONAL_VECTORS_CTE}, {sql.STORED_CTE},
    queries AS (SELECT term AS query, [term] AS terms FROM {sql.REQUESTED_TERMS} SEMI JOIN known USING (term)),
    counted AS {hashtag_lists("stored", "query IN (SELECT query FROM queries)")},
    nearest AS (FROM {_top_per_kind(_nearest_terms("queries", "query", "term <> query", 100), "query")} WHERE kind = 'hashtag'),
    listed AS (SELECT query, counted.rank AS by_count, nearest.rank AS by_vector
               FROM counted FULL JOIN nearest USING (query, term))
    SELECT query, CAST(count(by_count) AS INTEGER) AS count_tags, CAST(count(by_vector) AS INTEGER) AS vector_tags,
           CAST(count(by_count + by_vector) AS INTEGER) AS shared_tags
    FROM queries LEFT JOIN listed USING (query) GROUP BY query"""

RELATED_HASHTAGS = f"""
    WITH {_CITY_VECTORS_CTE}, tags AS (FROM known WHERE contains(term, '#')),
    scored AS (SELECT model_key, hashtag, term AS related, {_COSINE} AS similarity
               FROM (SELECT model_key, term AS hashtag, unit_vector AS target FROM tags) JOIN tags USING (model_key)
               WHERE term <> hashtag)
    SELECT model_key, hashtag, rank, related, similarity
    FROM {sql.top_per_key("scored", "model_key, hashtag", "similarity DESC, related", 10)}"""

MODEL_COVERAGE = f"""
    WITH {_NATIONAL_VECTORS_CTE},
    terms AS (SELECT CAST({sql.CREATION_TIME} AS DATE) AS day, unnest(tokens) AS term FROM {sql.ENGLISH_CORPUS})
    SELECT day, {sql.TERM_KIND} AS kind, count(*) AS occurrences, count(norm) AS known_occurrences,
           count(DISTINCT term) FILTER (norm IS NULL) AS unknown_terms, count(norm) / count(*) AS coverage
    FROM terms LEFT JOIN known USING (term) WHERE day IS NOT NULL GROUP BY day, kind"""
