"""Readers for the Parquet tables in a data folder, each a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfspark import schemas
from shelfspark.sources.filesystem import Location, escape_glob

SCHEMAS = {
    "receipt_logs": schemas.LOG_FILES,
    "log_uploads": schemas.LOG_UPLOADS,
    "raw_lines": schemas.TEXT_LINES,
    "pos_lines": schemas.LINES,
    "product_stats": schemas.PRODUCTS,
    "prior_segments": schemas.CLUSTERED_PRODUCTS,
    "monthly_reports": schemas.MONTHLY_REPORTS,
    "lead_times": schemas.LEAD_TIMES,
}

_BATCH_BYTES_PER_CORE = 512 << 20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, which also avoids a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts late-arriving files of any age.

    Micro-batches are limited to ``files_per_batch`` files if set, and otherwise to a size in bytes
    that scales with the cluster's default parallelism.
    """
    # By default, Spark silently ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    n_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", n_cores * _BATCH_BYTES_PER_CORE)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or file as a stream. A single file produces one micro-batch."""
    reader = create_stream_reader(spark, files_per_batch).schema(schema)
    location = Location(spark, path)
    if not location.is_file():
        return reader.parquet(escape_glob(location.path))
    # The file source accepts a folder or a glob, but not a plain file path.
    folder, _, file_name = escape_glob(location.qualified()).rpartition("/")
    return reader.parquet(f"{folder}/{{{file_name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return read_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a file stream."""
    return stream_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])
