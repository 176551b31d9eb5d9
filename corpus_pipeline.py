"""Turn raw documents into training token ids: language identification, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the
input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct

from tagloom.llm import language_id, line_dedup, mixing, near_dedup
from tagloom.llm.byte_bpe import Tokenizer
from tagloom.llm.queries import read_table
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import WORD_PATTERN


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop texts with no letters or no clear language."""
    return language_id.train(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no words by the removal are dropped.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    filtered_df = deduped_df.where(
        (col("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% five-word shingle overlap and keep the one with the lowest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document up to three times, with source weights cycling through 1, 2, 3. Copies keep their id."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and the round-trip check ``restores_text``.

    Existing columns with these three names are overwritten; all others are preserved.
    """
    restores_text = col("decoded") == coalesce(
        col("text").cast("string"), lit("")
    ).cast("binary")
    row = col("row").withField("token_ids", col("token_ids")).dropFields("text")
    row = row.withField("n_tokens", array_size("token_ids").cast("long")).withField(
        "restores_text", restores_text
    )
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    return (
        Tokenizer.load()
        .round_trip(docs.select("text", passthrough_struct))
        .select(row.alias("row"))
        .select("row.*")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            previous_df, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.drop(previous_df)
        return store(STAGES[-1][1](spark, docs, sf_dir))
