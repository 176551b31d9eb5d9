"""Check that each query with reference SQL returns the same result as that SQL."""

import pytest

from tagloom.queries import (
    captures,
    captures_sql,
    corpus,
    corpus_sql,
    counts,
    counts_sql,
    posts,
    posts_sql,
    search,
    search_sql,
    sentiment,
    sentiment_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

SQL_BY_QUERY = {
    captures.cut_capture_batches: captures_sql.CAPTURE_BATCHES,
    captures.scan_batches: captures_sql.BATCH_LISTING,
    captures.read_capture_files: captures_sql.CAPTURE_RECORDS,
    captures.process_recent_batches: captures_sql.RECENT_CLEANED_POSTS,
    captures.process_all_batches: captures_sql.ALL_CLEANED_POSTS,
    captures.append_stored_posts: captures_sql.STORED_POSTS_AFTER_APPEND,
    captures.upsert_stored_posts: captures_sql.STORED_POSTS_AFTER_UPSERT,
    captures.prune_stored_posts: captures_sql.STORED_POSTS_AFTER_PRUNING,
    captures.batch_status_report: captures_sql.BATCH_STATUSES,
    captures.batch_time_center: captures_sql.BATCH_CENTERS,
    captures.combine_corpora: captures_sql.COMBINED_CORPORA,
    captures.write_batch_corpora: captures_sql.BATCH_TEXT_LINES,
    captures.trending_hashtags: captures_sql.HASHTAG_LIFTS,
    captures.read_corpus_text: captures_sql.CORPUS_SENTENCES,
    posts.flatten_posts: posts_sql.FLAT_POSTS,
    posts.split_posts_by_language: posts_sql.LANGUAGE_SPLIT,
    posts.filter_geo_boxes: posts_sql.CONTINENTAL_POSTS,
    posts.filter_track_keyword: posts_sql.TRACKED_POSTS,
    posts.drop_retweets_and_neutral: posts_sql.NON_NEUTRAL_ORIGINAL_POSTS,
    posts.assign_states: posts_sql.POST_STATES,
    posts.clean_text_stages: posts_sql.TEXT_STAGES,
    posts.write_corpus_text: posts_sql.CORPUS_LINES,
    posts.pad_symbols: posts_sql.PADDED_TEXTS,
    posts.drop_escape_residue: posts_sql.TEXTS_WITHOUT_NOISE_TOKENS,
    posts.post_length_counts: posts_sql.LENGTH_COUNTS,
    posts.extract_hashtags: posts_sql.EXTRACTED_HASHTAGS,
    posts.append_first_hashtag: posts_sql.TEXTS_WITH_FIRST_HASHTAG,
    corpus.remove_stop_words: corpus_sql.TEXTS_WITHOUT_STOP_WORDS,
    corpus.model_vocabulary: corpus_sql.VOCABULARY,
    corpus.match_term_tokens: corpus_sql.TOKENS_OF_MATCHING_POSTS,
    corpus.match_substring_tokens: corpus_sql.TOKENS_WITH_SUBSTRING,
    search.build_hashtag_index: search_sql.HASHTAG_INDEX,
    search.lookup_hashtag_posts: search_sql.HASHTAG_LOOKUPS,
    search.refresh_hashtag_index: search_sql.INDEX_GROWTH,
    search.search_posts: search_sql.SEARCH_HITS,
    search.topic_digests: search_sql.TOPIC_DIGESTS,
    sentiment.analyze_posts: sentiment_sql.TOP_WORDS_BY_EMOTICON,
    sentiment.classify_sentiment: sentiment_sql.PREDICTIONS,
    sentiment.append_sentiment_token: sentiment_sql.TEXTS_WITH_LABEL,
    sentiment.sentiment_summary: sentiment_sql.OVERALL_SENTIMENT,
    sentiment.top_words_by_predicted_sentiment: sentiment_sql.TOP_WORDS_BY_PREDICTION,
    sentiment.hashtag_sentiment: sentiment_sql.SENTIMENT_BY_HASHTAG,
    sentiment.batch_sentiment_timeline: sentiment_sql.SENTIMENT_BY_BATCH,
    sentiment.state_daily_sentiment: sentiment_sql.SENTIMENT_BY_STATE_AND_DAY,
    sentiment.export_training_csv: sentiment_sql.TWO_CLASS_EXAMPLES,
    sentiment.export_training_json: sentiment_sql.THREE_CLASS_EXAMPLES,
    sentiment.evaluate_supplied_classifier: sentiment_sql.CONFUSION_MATRIX,
    counts.recommend_by_cooccurrence: counts_sql.COOCCURRING_TERMS,
    counts.recommend_from_raw_posts: counts_sql.TERMS_POSTED_WITH_COFFEE,
    counts.hashtags_for_every_word: counts_sql.TOP_HASHTAGS_PER_WORD,
    counts.recommend_by_state: counts_sql.COFFEE_HASHTAGS_BY_STATE,
    counts.top_hashtags_by_state: counts_sql.TOP_HASHTAGS_BY_STATE,
    counts.suggest_tags_by_counts: counts_sql.COUNT_BASED_SUGGESTIONS,
    counts.evaluate_count_recommender: counts_sql.COUNT_BASED_HIT_RATES,
    streams.capture_keyword_stream: streams_sql.FIRST_TRACKED_MESSAGES,
    streams.stream_process_captures: streams_sql.INGESTED_POSTS,
    streams.stream_track_keywords: streams_sql.KEYWORD_COUNTS,
    streams.stream_hourly_hashtags: streams_sql.HOURLY_TOP_HASHTAGS,
    streams.stream_state_sentiment: streams_sql.SENTIMENT_BY_STATE,
    streams.stream_hashtag_index: streams_sql.SHORT_INDEX,
    streams.stream_cooccurrence: streams_sql.REQUESTED_HASHTAG_LISTS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def assert_query_matches_sql(spark, query, data_dir):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert_same_table(query(spark, data_dir).toArrow(), expected)
    return expected.num_rows


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert assert_query_matches_sql(spark, query, sample_dir) > 0


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, either_path, query):
    assert assert_query_matches_sql(spark, query, awkward_dir) > 0


@parametrize_queries
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_sql(spark, query, empty_dir)
