"""The command line: ``python -m tagloom COMMAND``."""

from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tagloom import commands
from tagloom.functions import times
from tagloom.functions.emoticons import SMILEY
from tagloom.operators import cooccurrence, corpus, hashtag_index, search, similarity
from tagloom.operators.batches import BATCH_SIZE, BatchChoice
from tagloom.plans.training import NATIONAL
from tagloom.plans.upkeep import WINDOW_DAYS
from tagloom.session import build_session
from tagloom.sources.corpora import TRAINING_PATTERN
from tagloom.streaming.capture import KEYWORD_CAPTURE_SIZE


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tagloom", description="Collect and clean posts, and recommend hashtags."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)
        return subparser.add_argument

    command(commands.collect, _feed, _output, _capture_files, _trigger, _micro_batches)

    add = command(commands.collect_keyword, _feed, _output, _trigger, _micro_batches)
    add("--number", type=int, default=KEYWORD_CAPTURE_SIZE, help="messages to capture")
    add("--keyword", default=SMILEY, help="empty to filter by language only")

    command(commands.replay_feed, _feed, _output, _capture_files)

    add = command(commands.process, _captures, _batch_choice, _table)
    add("--store", help="stored-posts folder or JDBC URL")
    add("--corpora", help="folder for the two corpora")
    add(
        "--append",
        action="store_true",
        help="add to the stored posts instead of replacing them",
    )
    add(
        "--record",
        help="folder in which to note what became of each file, for 'backfill'",
    )

    add = command(commands.backfill, _captures, _table, _rows)
    add("--store", required=True, help="stored-posts folder or JDBC URL")
    add("--record", required=True, help="the folder that was given to 'process'")

    add = command(commands.prune, _feed, _label, _index_cap, _table)
    add("--store", required=True, help="stored-posts folder or JDBC URL")
    add(
        "--trained",
        help="output folder of 'train', whose hashtag indexes are pruned too",
    )
    add(
        "--days",
        type=int,
        default=WINDOW_DAYS,
        help="days of posts to keep, negative for all; default: %(default)s",
    )
    add(
        "--run-date",
        type=date.fromisoformat,
        default=times.today(),
        help="default: today",
    )
    add("--seed", type=int, default=corpus.SEED)
    add(
        "--compact",
        action="store_true",
        help="also merge the small files that many loads leave",
    )

    command(commands.status, _captures, _batch_choice, _rows)

    add = command(commands.watch, _captures, _trigger, _micro_batches)
    add("--store", required=True, help="stored-posts folder")

    add = command(commands.merge, _captures, _table)
    add("--store", required=True, help="stored-posts folder or JDBC URL")

    command(commands.batch_texts, _captures, _batch_choice, _output)

    add = command(commands.combine, _output)
    add("--folder", required=True, help="folder of text files")
    add("--pattern", default=TRAINING_PATTERN, help="default: %(default)s")
    add(
        "--names",
        nargs="+",
        default=(),
        help="take these files instead of those that match",
    )
    add("--shuffle-seed", type=int, help="put the lines in a random order")

    add = command(commands.export, _captures, _output)
    add("--format", choices=["csv", "json"], default="csv")
    add(
        "--drop-neutral",
        action="store_true",
        help="export only positive and negative posts",
    )
    add("--keep-retweets", action="store_true")
    add("--shuffle", action="store_true", help="shuffle JSON too; CSV always is")
    add("--seed", type=int, default=corpus.SEED)

    command(commands.train_classifier, _captures, _output)

    add = command(commands.evaluate)
    add("--examples", required=True, help="output folder of 'export --format json'")
    add(
        "--classifier",
        required=True,
        help="output folder of 'train-classifier', or of a saved predictor",
    )

    add = command(commands.analyze, _captures, _stop_words, _rows)
    add(
        "--classifier",
        help="output folder of 'train-classifier'; default: label by emoticons",
    )
    add("--limit", type=int, default=100, help="words per label")

    add = command(
        commands.train,
        _corpus,
        _table,
        _output,
        _label,
        _index_cap,
        _training_settings,
        _stop_words,
    )
    add("--name", default="USmodel", help="start of the model keys")
    add("--shuffle", action=BooleanOptionalAction, default=True)
    add(
        "--without-stop-words",
        action="store_true",
        help="also train a model without stop words",
    )
    add(
        "--trainable",
        action="store_true",
        help="keep the weights that 'train-more' needs",
    )

    add = command(commands.train_more, _corpus, _table, _output)
    add("--model", required=True, help="model key")

    add = command(commands.refresh_index, _corpus, _table, _trained, _label)
    add(
        "--segment",
        required=True,
        help="a name for these posts, such as their day; adding it again replaces them",
    )

    add = command(commands.lookup, _trained, _label, _rows)
    add("tags", nargs="+")
    add(
        "--full",
        action="store_true",
        help="use the full index instead of the short one",
    )

    add = command(
        commands.trending,
        _captures,
        partial(_batch_choice, default=BatchChoice(26, 1)),
        _output,
        _rows,
    )
    add("--recent-days", type=int, default=1)

    add = command(commands.summarize, _corpus, _table)
    add("terms", nargs="+")
    add(
        "--posts",
        type=int,
        default=search.POSTS_PER_TOPIC,
        help="how many of a term's posts to choose from",
    )
    add("--words", type=int, default=100, help="most words per summary")
    add(
        "--ratio",
        type=float,
        help="take this share of the posts instead, however long they are",
    )

    add = command(commands.recommend, _trained, _rows)
    add("terms", nargs="+")
    add("--model", action="append", help="model key; default: all")
    add("--limit", type=int, default=similarity.LIST_LENGTH, help="terms of each kind")
    add(
        "--pool",
        type=int,
        default=similarity.POOL_SIZE,
        help="nearest terms to pick them from",
    )

    add = command(commands.count, _corpus, _table, _stop_words, _rows)
    add("term")
    add(
        "--limit", type=int, default=cooccurrence.LIST_LENGTH, help="terms of each kind"
    )

    command(commands.run_all, _feed, _output, _micro_batches, _training_settings)

    add = command(commands.query, _rows)
    add(
        "name",
        help="module and function in tagloom.queries, as in counts.recommend_by_cooccurrence",
    )
    add("--data", required=True, help="folder of Parquet tables")
    add("--output", help="save the result here instead of showing it")
    return parser


def _feed(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        required=True,
        help="Parquet file or folder of message_no, received_at, message",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="where the result goes")


def _captures(parser: ArgumentParser) -> None:
    parser.add_argument("--captures", required=True, help="folder of capture files")


def _trained(parser: ArgumentParser) -> None:
    parser.add_argument("--trained", required=True, help="output folder of 'train'")


def _capture_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file-size", type=int, default=BATCH_SIZE, help="messages per file"
    )
    parser.add_argument(
        "--box",
        nargs=4,
        type=float,
        action="append",
        metavar=tuple("WSEN"),
        help="default: the US",
    )


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; default: catch up, stop",
    )


def _micro_batches(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=int, help="most input files per micro-batch"
    )


def _label(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--label",
        default="",
        help="names the data in model keys and indexes, as in --label=-d26",
    )


def _index_cap(parser: ArgumentParser) -> None:
    default = hashtag_index.SHORT_INDEX_CAP
    parser.add_argument(
        "--index-cap",
        type=int,
        default=default,
        help="entries per tag in the short index",
    )


def _batch_choice(parser: ArgumentParser, default: BatchChoice | None = None) -> None:
    default = default or BatchChoice()
    parser.add_argument(
        "--days", type=int, default=default.days, help="negative for files of any time"
    )
    parser.add_argument(
        "--step",
        type=int,
        default=default.step,
        help="take every STEP-th file; default: %(default)s",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=default.run_date,
        help="default: today",
    )
    parser.add_argument(
        "--exact-names",
        action="store_true",
        help="give no time to names that go on after the minute",
    )


def _table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="stored_posts", help="table name, if --store is a JDBC URL"
    )


def _corpus(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--store", help="stored-posts folder or JDBC URL")
    either.add_argument("--corpus", help="text file or folder, one post per line")
    parser.add_argument("--column", default="text", help="text column of --store")
    parser.add_argument(
        "--pattern", default="*", help="which files of --corpus to read"
    )


def _stop_words(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        metavar="FILE",
        help="one word per line; default: Spark's English list",
    )


def _rows(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=300, help="most rows to print")


def _training_settings(parser: ArgumentParser) -> None:
    for setting in fields(NATIONAL):
        option = "--" + setting.name.replace("_", "-")
        default = getattr(NATIONAL, setting.name)
        parser.add_argument(
            option, type=setting.type, default=default, help="default: %(default)s"
        )
