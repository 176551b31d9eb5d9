"""Queries that run each operator on a full table from a data directory, with production settings."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, col, crc32, expr, sha2

from tagloom.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    repetition,
    substring_dedup,
)
from tagloom.llm.byte_bpe import Tokenizer
from tagloom.llm.minhash import MinHashConfig

#: Input table schemas. Each table is a Parquet file or directory named ``<name>.parquet`` in the data directory.
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, with ``predicted`` set to 1 for scores of at least 0.7.

    A quarter of the labels are ``held_out``. The remaining documents labelled good are the positive examples;
    those labelled bad are treated as unlabelled.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.train(
        docs,
        read_table(spark, data_dir, "labels").where((col("quality") == 1) & ~held_out),
    )
    predicted = expr("int(score >= 0.7) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words ``taken`` per document in a size-preserving mix with source weights cycling through 1, 2, 3."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, repetition coverage, ``kept`` flag and, if rejected, its ``failed_rule``."""
    rules = repetition.RepetitionRules()
    results = repetition.apply_repetition_rules(
        read_table(spark, data_dir, "documents"), rules
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "failed_rule",
        *rules.coverage_limits,
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 of its token ids and of its decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    tokenizer = Tokenizer.load()
    return tokenizer.decode(
        tokenizer.encode(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, ``score`` and ``ambiguous`` flag. A third are ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = language_id.train(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at a cosine similarity threshold of 0.95, its group and its kept flag."""
    return embedding_dedup.find_similar_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and ``kept`` flag, at 85% Jaccard similarity of five-word shingles."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(percent=85)
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``text`` without previously seen passages, along with the spans and words removed."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``text`` without previously seen three-line windows, along with the lines removed."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a Pitman-Yor model. A seventh are ``held_out``."""
    scores = language_model.train_and_score(
        read_table(spark, data_dir, "documents"), ~in_fold(2, 7)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", expr("NOT learned AS held_out"), *metric_cols)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, words covered by benchmark 10-grams, and count and hash of matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.mark_contamination(
        docs.select("doc_id", "text"), benchmark
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return flagged.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")
