"""DuckDB SQL reference implementations of the queries in ``sentiment``."""

from tagloom.queries import shared_sql as sql

_ORIGINAL_POSTS = sql.with_emoticons("(FROM posts WHERE NOT retweeted)")
_PREDICTED_POSTS = sql.with_prediction(sql.with_emoticons("posts"))
_PREDICTED_STORED_POSTS = sql.with_prediction("stored_posts")


def _top_terms(labelled_posts: str) -> str:
    term_counts = f"""(
        SELECT label, term, count(*) AS occurrences
        FROM (SELECT label, unnest({sql.tokens("text")}) AS term FROM {labelled_posts})
        WHERE term NOT IN (FROM stop_words) GROUP BY ALL)"""
    return f"SELECT label, rank, term, occurrences FROM {sql.top_per_key(term_counts, 'label', 'occurrences DESC, term', 100)}"


def _training_examples(
    exclude_pattern: str, labelled_posts: str = _ORIGINAL_POSTS
) -> str:
    filtered_tokens = f"list_filter({sql.tokens('lower(text)')}, lambda t: NOT regexp_matches(t, '{exclude_pattern}'))"
    return f"SELECT {sql.join_strings(filtered_tokens)} AS text, sent_lab AS label FROM {labelled_posts}"


TOP_WORDS_BY_EMOTICON = _top_terms(
    f"(SELECT sent_lab AS label, {sql.without_punctuation('lower(text)')} AS text FROM {_ORIGINAL_POSTS})"
)

TOP_WORDS_BY_PREDICTION = _top_terms(_PREDICTED_STORED_POSTS)

PREDICTIONS = (
    f"SELECT id, pos_score, neg_score, net_score, label FROM {_PREDICTED_POSTS}"
)

TEXTS_WITH_LABEL = f"SELECT id, coalesce(text, '') || ' !' || label AS text FROM {_PREDICTED_STORED_POSTS}"

OVERALL_SENTIMENT = f"""
    SELECT CAST(coalesce(sum(smiley), 0) AS BIGINT) AS smiley_total,
           CAST(coalesce(sum(frowney), 0) AS BIGINT) AS frowney_total,
           {sql.label_counts("label")}, count(*) AS total, {sql.OVERALL_LABEL} AS overall
    FROM {_PREDICTED_POSTS}"""

SENTIMENT_BY_HASHTAG = f"""
    SELECT tag, count(*) AS post_count, {sql.label_counts("label")}, (pos - neg) / post_count AS balance
    FROM (SELECT unnest(list_distinct({sql.tokens("text")})) AS tag, label FROM {_PREDICTED_STORED_POSTS})
    WHERE contains(tag, '#') GROUP BY tag"""

SENTIMENT_BY_BATCH = f"""
    SELECT file_name, batch_time, {sql.label_counts("label")}, count(*) AS total, {sql.OVERALL_LABEL} AS overall
    FROM (SELECT *, {sql.BATCH_TIME} AS batch_time FROM {sql.with_prediction(sql.with_emoticons(sql.CAPTURED_POSTS))})
    WHERE batch_time IS NOT NULL GROUP BY file_name, batch_time"""

SENTIMENT_BY_STATE_AND_DAY = f"""
    SELECT state, day, {sql.label_counts("sent_lab")}
    FROM (SELECT *, CAST({sql.CREATION_TIME} AS DATE) AS day FROM {sql.with_state(_ORIGINAL_POSTS)})
    WHERE day IS NOT NULL GROUP BY state, day"""

TWO_CLASS_EXAMPLES = _training_examples(":[()]|,") + " WHERE sent_lab <> 'net'"

THREE_CLASS_EXAMPLES = _training_examples(":[()]")

_ALL_EXAMPLES = f"(SELECT text, label AS truth FROM ({_training_examples(':[()]', sql.with_emoticons('posts'))}))"

CONFUSION_MATRIX = f"""
    WITH counted AS (SELECT truth, label AS predicted, count(*) AS n
                     FROM {sql.with_prediction(_ALL_EXAMPLES)} GROUP BY ALL),
    names AS (SELECT unnest(['pos', 'neg', 'net']) AS name)
    SELECT truth AS label, predicted, coalesce(n, 0) AS post_count,
           post_count / sum(n) OVER (PARTITION BY truth) AS label_share,
           post_count / sum(n) OVER (PARTITION BY predicted) AS predicted_share
    FROM (FROM names a(truth), names b(predicted)) LEFT JOIN counted USING (truth, predicted)"""
