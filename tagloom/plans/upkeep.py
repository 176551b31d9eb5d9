"""Retention job that removes expired and deleted posts from the post store and both hashtag indexes."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tagloom.functions import hashtags, times
from tagloom.operators import corpus, hashtag_index
from tagloom.operators.lookups import prepare_lookup_join
from tagloom.plans.processing import Store
from tagloom.plans.training import TrainingOutput
from tagloom.sources import messages
from tagloom.sources.post_store import RowFilter
from tagloom.sources.workspace import stage_as_parquet

#: Length of the model training window, in days.
WINDOW_DAYS = 26


def select_expired_or_deleted(
    feed: DataFrame, run_date: date, days: int = WINDOW_DAYS
) -> RowFilter:
    """Build a filter for posts deleted in ``feed`` or created at least ``days`` before the start of ``run_date``.

    A deletion notice applies whether it arrived before or after its post. Posts with an unparseable timestamp never
    expire, and a negative ``days`` disables expiry.
    """
    deleted_ids = stage_as_parquet(
        messages.extract_deleted_ids(feed, "message").distinct()
    )
    return RowFilter(
        deleted_ids,
        days >= 0 and times.parse_created_at() <= times.days_before(run_date, days),
    )


def prune(
    store: Store,
    row_filter: RowFilter,
    output: TrainingOutput | None = None,
    tokenize: Callable[[DataFrame], DataFrame] = corpus.tokenized,
    cap: int = hashtag_index.SHORT_INDEX_CAP,
    seed: int = corpus.SEED,
) -> None:
    """Remove the posts matching ``row_filter`` from ``store``, and their entries from the indexes in ``output``.

    ``tokenize``, ``cap`` and ``seed`` must match those used to build the indexes. The table is updated last, so a
    retry after an interrupted run finds the same posts and completes the job. Nothing is written if no posts match.
    """
    posts = store.read()
    ids = stage_as_parquet(row_filter.within(posts).select("id").distinct())
    if ids.isEmpty():
        return
    if output is not None:
        retained_posts = row_filter.outside(
            posts.where(hashtags.contains_hashtag("text"))
        )
        _prune_indexes(
            output,
            _compute_index_changes(output.index.load(), ids, retained_posts, tokenize),
            cap,
            seed,
        )
    store.remove(row_filter, ids)


def _compute_index_changes(
    entries: DataFrame,
    ids: DataFrame,
    retained_posts: DataFrame,
    tokenize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return entries with ``change`` set to ``kept`` or ``restored``, plus a ``removed`` row per tag losing entries.

    The results are staged together so that all three joins reuse a single broadcast of ``ids``.
    """
    join_on_id = prepare_lookup_join(ids, ["id"])
    # Rows can share an id and entries do not identify their source row, so rebuild the entries of retained rows.
    restored = hashtag_index.entries(
        tokenize(join_on_id(retained_posts, "semi"))
    ).withColumn("change", lit("restored"))
    kept = join_on_id(entries, "anti").withColumn("change", lit("kept"))
    removed = (
        join_on_id(entries, "semi")
        .select("tag")
        .distinct()
        .withColumn("change", lit("removed"))
    )
    return stage_as_parquet(
        restored.unionByName(kept).unionByName(removed, allowMissingColumns=True)
    )


def _prune_indexes(
    output: TrainingOutput, changes: DataFrame, cap: int, seed: int
) -> None:
    """Apply ``changes`` to both indexes, resampling examples only for the affected tags."""
    remaining = changes.where("change != 'removed'").drop("change")
    join_on_tag = prepare_lookup_join(
        stage_as_parquet(changes.where("change != 'kept'").select("tag").distinct()),
        ["tag"],
    )
    examples = hashtag_index.random_entries(join_on_tag(remaining, "semi"), cap, seed)
    # Write the short index first: once the full index is replaced, a retry cannot identify the affected tags.
    output.short_index.replace(
        join_on_tag(output.short_index.load(), "anti").unionByName(examples)
    )
    output.index.replace(remaining)
