"""Source mixing to target weights by systematic sampling, using only built-in Spark functions.

Within a source, the documents are assigned consecutive intervals whose lengths are their expected copy counts,
all shifted by one random offset. A document is sampled once for every integer in its interval. Each copy count
is therefore its expected value rounded up or down, and rounding errors cancel instead of accumulating.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagloom.functions.columns import uniform
from tagloom.llm.frames import (
    join_results,
    document_key,
    nest_rows,
    deduplicate_by_document,
)
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import WORD_PATTERN
from tagloom.operators.lookups import lookup_join
from tagloom.operators.ranking import number_rows

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(22, 15)"


@dataclass(frozen=True)
class MixtureConfig:
    #: Either a mapping from source name to weight, where unlisted sources get weight 0, or a sequence of weights
    #: assigned round-robin to the sources, sorted by name in code point order with nulls last.
    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    #: Target word count of the mix, as a multiple of the input word count.
    budget: float = 1.0
    #: Maximum copies per document. Any shortfall this causes in a source is redistributed to the others by weight.
    max_repeats: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (target word count for
    the source), ``copies`` and ``taken`` (``size`` times ``copies``). Documents are ordered by size, so a source
    deviates from its target by less than its longest document. Ties are broken by a seeded hash, so reruns are
    deterministic. A null source is treated as a separate source. Documents with no words or a null text are never
    sampled. Duplicate rows are counted separately, and ids may be null. Empty input gives empty output.
    """
    columns = (
        "document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
    )
    return _build_plan(docs, config).select(*columns, expr("size * copies AS taken"))


def mix(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the rows of ``docs``, each repeated the number of times given by ``plan_mix``.

    Rows with the same id, text and source are deduplicated, and one representative is used for all their copies.
    """
    plan = _build_plan(docs, config)
    unique_docs = deduplicate_by_document(nest_rows(docs, document_key("source")), plan)
    sampled = join_results(
        unique_docs, plan.where("copies > 0").select("document", "copies"), "document"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _build_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = zeroifnull(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
    ).cast("long")
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            docs.select(document_key("source"), source_key, word_count.alias("size"))
        )
        sources = scratch.store(
            _with_source_weights(
                doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
                config,
            )
        )
        targets = sources.select(
            "origin", "source_size", _target_size(sources, config).alias("target")
        )
        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0)
        with_expected = lookup_join(doc_sizes, targets, ["origin"]).withColumn(
            "expected", sampling_rate.cast(_COPIES_TYPE)
        )

        interval_end = col("running") + floor(
            uniform(lit(config.seed), "origin").cast("decimal(18, 17)"), 15
        )
        copies = floor(interval_end) - floor(interval_end - col("expected"))
        with_running_sum = _with_running_sum(with_expected, config.seed, scratch)
        return store(
            with_running_sum.select(
                *doc_sizes.columns,
                "source_size",
                "target",
                copies.cast("int").alias("copies")
            )
        )


def _with_source_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        source = col("origin.source")
        weight_cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = number_rows(sources, [], [asc_nulls_last("origin.source")], "rank")
    weight_index = ((col("rank") - 1) % len(config.weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in config.weights]), weight_index)
    ).drop("rank")


def _target_size(sources: DataFrame, config: MixtureConfig) -> Column:
    """Return each source's target word count: its weight times a common scale factor, capped at its capacity.

    The scale factor is raised until the uncapped sources cover the shortfall of the capped ones (water-filling).
    """
    capacity = (config.max_repeats * col("source_size")).cast("double")
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity < scale * weight
        total_target, num_capped, capped_words, uncapped_weight = sources.agg(
            config.budget * F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight).cast(_COPIES_TYPE)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(scale * weight, capacity)
        scale = (total_target - capped_words) / float(uncapped_weight)
        prev_num_capped = num_capped


def _with_running_sum(df: DataFrame, seed: int, scratch: ScratchSpace) -> DataFrame:
    """Add a ``running`` column with the cumulative sum of ``expected`` within each source.

    The rows are range-partitioned so that a large source is summed by many tasks. The window that spans a
    whole source only processes one subtotal per partition.
    """
    keyed = df.withColumns(
        {"lot": xxhash64(lit(seed), "document"), "split": spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange("origin", "size", "lot", "split").withColumn(
        "run", spark_partition_id()
    )
    partitioned = scratch.store(partitioned)
    subtotals = partitioned.groupBy("origin", "run").agg(
        F.sum("expected").alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy("origin").orderBy("run")
    ) - col("total")
    offsets = scratch.store(
        subtotals.select(
            "origin", "run", preceding_total.cast("decimal(32, 15)").alias("before")
        )
    )
    partition_window = (
        Window.partitionBy("origin", "run")
        .orderBy("size", "lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = lookup_join(partitioned, offsets, ["origin", "run"])
    return with_offsets.withColumn(
        "running", col("before") + F.sum("expected").over(partition_window)
    )
