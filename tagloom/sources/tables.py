"""I/O for the input tables in a data folder and for the small lookup tables used by jobs."""

import posixpath

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tagloom.functions import text
from tagloom.operators.sizing import ensure_parallelism
from tagloom.sources import schemas, text_files
from tagloom.sources.folders import Folder, file_stream
from tagloom.sources.workspace import make_unique_path

# Rows in these tables take far longer to process than to read, and one compressed split can contain very many rows.
_COMPUTE_HEAVY_TABLES = (
    "posts",
    "stored_posts",
    "feed_messages",
    "requests",
    "analogies",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    df = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
    return ensure_parallelism(df) if name in _COMPUTE_HEAVY_TABLES else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_table``, but return a streaming DataFrame."""
    return stream_parquet(
        spark,
        f"{data_dir}/{name}.parquet",
        schemas.TABLE_SCHEMAS[name],
        files_per_batch,
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a stream, including files added to the folder later."""
    # The streaming file source accepts a folder or a glob pattern, but not the path of a single file.
    parent, name = posixpath.split(path.rstrip("/"))
    return (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .parquet(posixpath.join(parent, f"{{{name}}}"))
    )


def unpack_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Unpack an archive table (``capture_lines`` or ``corpus_lines``) into text files and return the new folder."""
    folder = make_unique_path(spark, name)
    text_files.unpack_archive(read_table(spark, data_dir, name), folder)
    return folder


def write_centroids(centroids: DataFrame, path: str) -> None:
    output_df = centroids.select("state", "latitude", "longitude")
    output_df.write.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_centroids(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV file of ``state, latitude, longitude`` with a header, or return ``None`` if it does not exist."""
    if not Folder(spark, path).exists():
        return None
    return spark.read.csv(path, schemas.CENTROID_SCHEMA, header=True, mode="FAILFAST")


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the distinct words of a text file into a ``word`` column. Defaults to Spark's English stop words."""
    if path is None:
        return spark.createDataFrame(
            zip(StopWordsRemover.loadDefaultStopWords("english")), "word string"
        )
    return (
        spark.read.text(path)
        .select(explode(text.tokens("value")).alias("word"))
        .distinct()
    )
