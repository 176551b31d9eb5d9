"""Handlers for the CLI subcommands. Their options are declared in ``cli``."""

from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions import geo
from tagloom.operators import cooccurrence, hashtag_index, search, similarity, summaries
from tagloom.operators.batches import BatchChoice
from tagloom.operators.word2vec import Settings
from tagloom.plans import (
    analysis,
    end_to_end,
    processing,
    replay,
    training,
    training_sets,
    trends,
    upkeep,
)
from tagloom.sources import captures, corpora, schemas, tables
from tagloom.sources.jdbc import JdbcPostStore
from tagloom.sources.post_store import PostStore
from tagloom.sources.run_record import RunRecord
from tagloom.sources.versioned import publish
from tagloom.streaming import capture, ingest
from tagloom.streaming.sinks import AVAILABLE_NOW, Trigger


def collect(spark: SparkSession, args: Namespace) -> None:
    """Collect English posts from the given bounding boxes into rolling capture files."""
    collector = capture.RollingCapture(spark, args.output)
    collector.start(
        _read_feed_stream(spark, args),
        args.file_size,
        _get_bounding_boxes(args),
        _get_trigger(args),
    ).awaitTermination()


def collect_keyword(spark: SparkSession, args: Namespace) -> None:
    """Capture a fixed number of English posts that contain a keyword or come from the Bay Area, then stop."""
    feed_stream = _read_feed_stream(spark, args)
    backlog_df = _read_archived_feed(spark, args)
    captured_df = capture.capture_keyword(
        feed_stream,
        args.output,
        args.number,
        args.keyword,
        _get_trigger(args),
        backlog_df,
    )
    print(f"Messages captured: {captured_df.count()}")


def replay_feed(spark: SparkSession, args: Namespace) -> None:
    """Split an archived feed into fixed-size capture files."""
    replay.replay_feed(
        _read_archived_feed(spark, args),
        args.output,
        args.file_size,
        _get_bounding_boxes(args),
    )


def process(spark: SparkSession, args: Namespace) -> None:
    """Clean capture files and write the stored-posts table and two text corpora."""
    store = _open_store(spark, args) if args.store else None
    run_record = RunRecord(spark, args.record) if args.record else None
    cleaned_df = processing.process_captures(
        spark,
        args.captures,
        _get_batch_selection(args),
        store,
        args.corpora,
        args.append,
        run_record,
    )
    print(f"Posts cleaned: {cleaned_df.count()}")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the capture files that a recorded run of 'process' skipped or could not read."""
    run_record = RunRecord(spark, args.record)
    processing.backfill(spark, args.captures, run_record, _open_store(spark, args))
    run_record.pending().orderBy("file_name").show(args.rows, truncate=False)
    print(f"Files still missing: {run_record.pending().count()}")


def prune(spark: SparkSession, args: Namespace) -> None:
    """Remove expired posts, and those that the feed reports deleted, from the stored posts and their indexes."""
    store = _open_store(spark, args)
    output = (
        training.TrainingOutput(spark, args.trained, args.label)
        if args.trained
        else None
    )
    expired_or_deleted = upkeep.select_expired_or_deleted(
        _read_archived_feed(spark, args), args.run_date, args.days
    )
    upkeep.prune(
        store,
        expired_or_deleted,
        output,
        training.stored_corpus,
        args.index_cap,
        args.seed,
    )
    if args.compact and isinstance(store, PostStore):
        store.compact()
    print(f"Posts left: {store.read().count()}")


def status(spark: SparkSession, args: Namespace) -> None:
    """Report the processing status of each capture file."""
    report_df = processing.build_status_report(
        spark, args.captures, _get_batch_selection(args)
    )
    report_df.orderBy("position").show(args.rows, truncate=False)
    print(f"Files processed: {processing.count_processed_files(report_df)}")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append capture files to the stored-posts table as they land."""
    store = PostStore(spark, args.store)
    ingest.ingest_captures(
        spark, args.captures, store, args.files_per_batch, _get_trigger(args)
    ).awaitTermination()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert posts from capture files into the stored-posts table by id."""
    processing.merge_captures(spark, args.captures, _open_store(spark, args))


def batch_texts(spark: SparkSession, args: Namespace) -> None:
    """Write two cleaned text files per capture file, with and without punctuation."""
    processing.write_batch_texts(
        spark, args.captures, _get_batch_selection(args), args.output
    )


def combine(spark: SparkSession, args: Namespace) -> None:
    """Concatenate text files, selected by pattern or by name, into one corpus."""
    output_path = processing.combine_files(
        spark, args.folder, args.output, args.pattern, args.names, args.shuffle_seed
    )
    print(f"Written to {output_path}")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export posts from capture files as a training set, labelled by their emoticons."""
    posts_df = captures.read_posts(spark, args.captures)
    labelled_df = training_sets.label_posts(
        posts_df, not args.drop_neutral, args.keep_retweets
    )
    if args.format == "csv":
        output_path = training_sets.export_csv(labelled_df, args.output, args.seed)
    else:
        output_path = training_sets.export_json(
            labelled_df, args.output, args.seed if args.shuffle else None
        )
    print(f"Written to {output_path}")


def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment classifier on emoticon-labelled captures and show its confusion matrix on held-out posts."""
    labelled_df = training_sets.label_posts(
        captures.read_posts(spark, args.captures), keep_neutral=False
    )
    confusion_df = (
        training_sets.train_classifier(labelled_df, args.output)
        .groupBy("label", "predicted")
        .count()
    )
    confusion_df.orderBy("label", "predicted").show()


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Show the confusion matrix of a saved classifier or predictor on an exported JSON training set."""
    classifier = training_sets.load_classifier(spark, args.classifier)
    training_sets.evaluate(
        corpora.read_training_json(spark, args.examples), classifier
    ).show()


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Show the most frequent words per sentiment among the original posts in capture files."""
    classifier = (
        training_sets.load_classifier(spark, args.classifier)
        if args.classifier
        else None
    )
    posts_df = captures.read_posts(spark, args.captures)
    stop_words = tables.read_stop_words(spark, args.stop_words)
    ranked_df = analysis.frequent_words_by_sentiment(
        posts_df, stop_words, classifier, args.limit
    )
    ranked_df.orderBy("label", "rank").show(args.rows, truncate=False)


def train(spark: SparkSession, args: Namespace) -> None:
    """Build hashtag indexes and train embedding models from stored posts or a text corpus."""
    model_keys = training.index_and_train(
        _read_corpus(spark, args),
        training.TrainingOutput(spark, args.output, args.label),
        _build_settings(args),
        args.index_cap,
        base_name=args.name,
        order=() if args.shuffle else ["id"],
        stop_words=(
            tables.read_stop_words(spark, args.stop_words)
            if args.without_stop_words
            else None
        ),
        trainable=args.trainable,
    )
    print("Models saved:", *model_keys)


def train_more(spark: SparkSession, args: Namespace) -> None:
    """Continue training a model on new posts. The model must have been saved with --trainable."""
    training.continue_training(
        _read_corpus(spark, args),
        training.TrainingOutput(spark, args.output),
        args.model,
    )


def refresh_index(spark: SparkSession, args: Namespace) -> None:
    """Add new posts to the full hashtag index that 'train' saved, without rebuilding it."""
    index = training.TrainingOutput(spark, args.trained, args.label).index
    index.add(hashtag_index.entries(_read_corpus(spark, args)), args.segment)


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up example posts for the given hashtags in a saved index."""
    output = training.TrainingOutput(spark, args.trained, args.label)
    entries_df = (output.index if args.full else output.short_index).lookup(args.tags)
    entries_df.orderBy("tag", "id").show(args.rows, truncate=False)


def trending(spark: SparkSession, args: Namespace) -> None:
    """Save hashtag indexes for a recent window and a longer baseline window of captures, and show trending hashtags."""
    lift_df = trends.trending_hashtags(
        spark, args.captures, args.output, _get_batch_selection(args), args.recent_days
    )
    lift_df.orderBy(["lift", "entries", "tag"], ascending=[False, False, True]).show(
        args.rows, truncate=False
    )


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Show a short summary of the posts matching each term."""
    terms_df = spark.createDataFrame(zip(args.terms), "term string")
    topics_df = search.build_topics(
        search.find_matches(_read_corpus(spark, args), terms_df), args.posts
    )
    summary_df = (
        summaries.summarize(topics_df, None, args.ratio)
        if args.ratio
        else summaries.summarize(topics_df, args.words)
    )
    summary_df.orderBy("term").show(len(args.terms), truncate=False, vertical=True)


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Show the words and hashtags most similar to the given terms, according to saved models."""
    models = training.TrainingOutput(spark, args.trained).models.load(args.model)
    ranked_df = similarity.recommend_per_model(
        models, args.terms, limit=args.limit, pool=args.pool
    )
    ranked_df.orderBy("model_key", "kind", "rank").show(args.rows, truncate=False)


def count(spark: SparkSession, args: Namespace) -> None:
    """Show the words and hashtags that co-occur most often with a term."""
    stop_words = tables.read_stop_words(spark, args.stop_words)
    ranked_df = cooccurrence.recommend_for_term(
        _read_corpus(spark, args), args.term, stop_words, args.limit
    )
    ranked_df.orderBy("kind", "rank").show(args.rows, truncate=False)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Collect, process and train, skipping completed steps, and save a recommended hashtag for every word."""
    recommendations_df = end_to_end.run_all(
        _read_feed_stream(spark, args), args.output, _build_settings(args)
    )
    print(
        "Written to",
        publish(
            spark, f"{args.output}/recommendations", recommendations_df.write.parquet
        ),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables, and show or save its result."""
    result_df = resolve_name(f"tagloom.queries.{args.name}")(spark, args.data)
    if args.output:
        print("Written to", publish(spark, args.output, result_df.write.parquet))
    else:
        result_df.show(args.rows, truncate=80)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return tables.stream_parquet(
        spark, args.feed, schemas.TABLE_SCHEMAS["feed_messages"], args.files_per_batch
    )


def _read_archived_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS["feed_messages"]).parquet(args.feed)


def _get_trigger(args: Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def _get_bounding_boxes(args: Namespace) -> Sequence[geo.Box]:
    return [geo.Box(*bounds) for bounds in args.box] if args.box else geo.CONTINENTAL_US


def _get_batch_selection(args: Namespace) -> BatchChoice:
    return BatchChoice(args.days, args.step, args.run_date, not args.exact_names)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    )


def _open_store(spark: SparkSession, args: Namespace) -> processing.Store:
    if args.store.startswith("jdbc:"):
        return JdbcPostStore(spark, args.store, args.table)
    return PostStore(spark, args.store)


def _read_corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.store:
        return training.stored_corpus(_open_store(spark, args).read(), args.column)
    return training.text_corpus(spark, args.corpus, args.pattern)
