"""Readers and writers for text corpora (one post per line) and labelled training sets (CSV or JSON Lines).

Each writer replaces the previous output at its path via ``versioned.publish`` and returns the directory
containing the new files. Readers accept a published path or any regular file or directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from tagloom.functions import text
from tagloom.sources import text_files
from tagloom.sources.versioned import publish, resolve_published_path

#: Extensions of the per-batch files: cleaned text, and text with punctuation preserved.
TRAINING_ENDING = ".ptxt"
READABLE_ENDING = ".pPtxt"
TRAINING_PATTERN = f"USA-*{TRAINING_ENDING}"
READABLE_PATTERN = f"USA-*{READABLE_ENDING}"
#: Names of the corpora that the per-batch files are merged into.
TRAINING_CORPUS = "USAcombined"
READABLE_CORPUS = "USAcombinedOrig"

_EXAMPLE_SCHEMA = "text string, label string"
# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_corpus(posts_df: DataFrame, path: str, column: str = "text") -> str:
    """Write one line per post, replacing embedded line breaks with spaces."""
    line = text.null_to_empty(column)
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    return publish(posts_df.sparkSession, path, posts_df.select(line).write.text)


def read_corpus(
    spark: SparkSession, path: str, pattern: str = "*", ordered: bool = False
) -> DataFrame:
    """Read a corpus with ``text_files.read_lines`` and add a ``tokens`` column, which is empty for blank lines."""
    lines_df = text_files.read_lines(
        spark, resolve_published_path(spark, path), pattern, ordered=ordered
    )
    return lines_df.withColumn("tokens", text.tokens("line"))


def write_training_csv(examples: DataFrame, path: str) -> str:
    return publish(
        examples.sparkSession,
        path,
        examples.select("text", "label").write.options(**_CSV_OPTIONS).csv,
    )


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_EXAMPLE_SCHEMA)
        .options(**_CSV_OPTIONS)
        .csv(resolve_published_path(spark, path))
        .fillna("", "text")
    )


def write_training_json(examples: DataFrame, path: str) -> str:
    return publish(
        examples.sparkSession, path, examples.select("text", "label").write.json
    )


def read_training_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_EXAMPLE_SCHEMA).json(resolve_published_path(spark, path))
