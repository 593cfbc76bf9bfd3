"""Read point-of-sale logs as rows of ``path``, ``modified_at`` and ``content``.

A source is either a folder of log files, or a Parquet table with these columns whose path ends in
``.parquet``. A Parquet table is much cheaper to list and read than millions of small log files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.receipt_text import LOG_SUFFIX
from shelfspark.schemas import LOG_FILES
from shelfspark.sources.filesystem import Location, escape_glob
from shelfspark.sources.tables import create_stream_reader, read_parquet, stream_parquet

log = logging.getLogger(__name__)


def _require_location(spark: SparkSession, source: str) -> Location:
    location = Location(spark, source)
    if not location.exists():
        raise FileNotFoundError(f"There is no log folder or log table at {source}.")
    return location


def _is_parquet_source(source: Location) -> bool:
    return source.path.endswith(".parquet")


def _decode_uri_expr(uri_col: str) -> str:
    return f"regexp_replace(url_decode(replace({uri_col}, '+', '%2B')), ':///', ':/')"


def _relativize_paths(
    folder: Location, files_df: DataFrame, path_expr: str = "path"
) -> DataFrame:
    return files_df.selectExpr(
        f"substring({path_expr}, {len(folder.qualified()) + 2}) AS path",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        "content",
    )


def _union_hidden_files(
    folder: Location, files_df: DataFrame, hidden_files: list[tuple]
) -> DataFrame:
    if not hidden_files:
        return files_df
    hidden_df = runtime.create_small_dataframe(
        folder.spark, hidden_files, "path STRING, millis BIGINT, content BINARY"
    )
    timestamped_df = hidden_df.withColumn(
        "modificationTime", F.timestamp_millis("millis")
    )
    return files_df.union(_relativize_paths(folder, timestamped_df))


def _get_input_file_uris(files_df: DataFrame) -> DataFrame:
    """Return the scan's input file URIs in a ``value`` column, keeping the listing in the JVM."""
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark)


def read_logs(spark: SparkSession, source: str) -> DataFrame:
    """Read the log files to parse. In a folder, files without ``LOG_SUFFIX`` are never opened."""
    location = _require_location(spark, source)
    if _is_parquet_source(location):
        return read_parquet(spark, location.path, LOG_FILES)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{LOG_SUFFIX}")
    # Disable partition discovery, which would skip files next to a subfolder like "year=2024".
    files_df = reader.option("recursiveFileLookup", True).load(
        escape_glob(location.path)
    )
    # Taking the path from _metadata lets filters prune files without opening them.
    visible_df = _relativize_paths(
        location, files_df, _decode_uri_expr("_metadata.file_path")
    )
    return _union_hidden_files(location, visible_df, location.hidden_files(LOG_SUFFIX))


def read_all_files(spark: SparkSession, source: str) -> DataFrame:
    """Read every file for auditing, including backups, empty files and files in subfolders."""
    location = _require_location(spark, source)
    if _is_parquet_source(location):
        return read_parquet(spark, location.path, LOG_FILES)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(escape_glob(location.path))
    # Empty files produce no rows, so recover them from the scan's existing file listing.
    paths_df = _get_input_file_uris(files_df).selectExpr(
        f"{_decode_uri_expr('value')} AS path"
    )
    empty_files_df = paths_df.join(
        files_df.select("path"), "path", "left_anti"
    ).withColumn("content", F.lit(b""))
    visible_df = _relativize_paths(
        location, files_df.unionByName(empty_files_df, allowMissingColumns=True)
    )
    return _union_hidden_files(location, visible_df, location.hidden_files(nested=True))


def stream_logs(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read logs like ``read_logs``, but as a stream. Files must be fully written when they appear.

    Files whose names start with ``_`` or ``.`` are treated as still being written and are skipped
    until renamed. A warning is logged for each such log file when the stream starts.
    """
    location = _require_location(spark, source)
    if _is_parquet_source(location):
        return stream_parquet(spark, location.path, LOG_FILES, files_per_batch)
    for path, _, _ in location.hidden_files(LOG_SUFFIX):
        log.warning("The stream passes over %s until it is renamed.", path)
    reader = (
        create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .options(pathGlobFilter=f"*{LOG_SUFFIX}", recursiveFileLookup=True)
    )
    return _relativize_paths(location, reader.load(escape_glob(location.path)))
