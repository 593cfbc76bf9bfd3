"""Read and write the output tables of batch jobs.

Each table is a folder of CSV or Parquet files. A ``_table.json`` metadata file with the format and
schema is written after the data files. A folder without it is incomplete and is never read.
"""

import json
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspark import runtime
from shelfspark.sources.csv_tables import (
    read_csv,
    read_external_csv,
    select_available_fields,
    write_csv,
)
from shelfspark.sources.filesystem import Location, escape_glob
from shelfspark.sources.tables import read_parquet

FORMATS = ("csv", "parquet")
_METADATA_FILE = "_table.json"


def _read_table_metadata(location: Location) -> dict | None:
    metadata_file = location / _METADATA_FILE
    try:
        return metadata_file.read_json() if metadata_file.exists() else None
    except json.JSONDecodeError:
        return None


def _read_with_metadata(location: Location, metadata: dict) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    if metadata["format"] == "csv":
        return read_csv(location.spark, location.path, schema, keep_empty_text=True)
    return read_parquet(location.spark, location.path, schema)


class OutputFolder:
    """A folder of one job's output tables. Each write overwrites only the named table.

    Args:
        spark: The Spark session used for reads.
        root: The output folder. Defaults to a new folder under ``spark.checkpoint.dir``.
        table_format: ``csv`` for exchange with other tools, or ``parquet``, which is several
            times smaller and faster for the next stage to read.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, table_format: str = "csv"
    ) -> None:
        if table_format not in FORMATS:
            raise ValueError(
                f"Expected one of {FORMATS} as the format, got {table_format!r}."
            )
        self.spark = spark
        self.root = Location(spark, root or runtime.new_scratch_path(spark))
        self.table_format = table_format

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested output folder with the same table format."""
        return OutputFolder(self.spark, self.path(name), self.table_format)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return (self.root / name).path

    def is_complete(self, name: str) -> bool:
        """Return whether the table was fully written."""
        return _read_table_metadata(self.root / name) is not None

    def write(
        self,
        name: str,
        df: DataFrame,
        inspect: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Write ``df`` and return the table's path.

        ``inspect`` is called with the written data before the table is marked complete, and may
        raise to reject it.
        """
        location = self.root / name
        if self.table_format == "csv":
            write_csv(df, location.path)
        else:
            location.require_replaceable()
            df.write.parquet(location.path, mode="overwrite")
        metadata = {"format": self.table_format, "schema": df.schema.jsonValue()}
        if inspect:
            inspect(_read_with_metadata(location, metadata))
        (location / _METADATA_FILE).write_json(metadata)
        return location.path

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[str]:
        """Write several tables concurrently and return their paths."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return runtime.run_concurrently(self.spark, *write_tasks)

    def empty_if_present(self, name: str) -> None:
        """Truncate the table if it exists, so a run that does not produce it leaves no stale rows."""
        if self.is_complete(name):
            self.write(
                name,
                runtime.create_small_dataframe(self.spark, [], self.read(name).schema),
            )

    def read(self, name: str) -> DataFrame:
        """Read a table, preserving the schema and values it was written with."""
        location = self.root / name
        metadata = _read_table_metadata(location)
        if metadata is None:
            raise FileNotFoundError(
                f"The table {location.path} is missing or unfinished."
            )
        return _read_with_metadata(location, metadata)


def read_input(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns of ``schema`` from a user-supplied path.

    The input is read as an ``OutputFolder`` table if it has table metadata, as Parquet if the path
    ends in ``.parquet``, and otherwise as CSV with a header. The first two keep their stored types.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There is no table at {path}.")
    metadata = None if location.is_file() else _read_table_metadata(location)
    if metadata:
        df = _read_with_metadata(location, metadata)
    elif location.path.endswith(".parquet"):
        df = spark.read.parquet(escape_glob(location.path))
    else:
        return read_external_csv(spark, location.path, schema, optional)
    return df.select(*select_available_fields(schema, df.columns, optional, path).names)
