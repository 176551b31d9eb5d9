"""Analysis job: word frequencies by sentiment label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from tagloom.functions import text
from tagloom.operators import filters, sentiment
from tagloom.operators.posts import denoised


def frequent_words_by_sentiment(
    posts: DataFrame,
    stop_words: DataFrame,
    classifier: sentiment.Classifier | None = None,
    limit: int = 100,
) -> DataFrame:
    """Classify raw posts, excluding retweets, and return the most frequent words per label.

    Punctuation is stripped only after labelling, because emoticons are made of punctuation.
    """
    labelled = sentiment.classify(denoised(filters.exclude_retweets(posts)), classifier)
    return sentiment.top_terms(
        labelled.withColumn("text", text.strip_punctuation(lower("text"))),
        stop_words,
        limit,
    )
