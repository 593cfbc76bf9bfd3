"""Merge-on-read Parquet tables with atomic multi-table commits, for incremental and streaming jobs.

Plain Parquet supports only append and overwrite, and neither is safe to interrupt. Each change is
therefore written to a new folder, a *layer*, and a small JSON commit file then lists the layers of
each table. A job that fails before committing leaves the tables unchanged. A key's rows in a newer
layer supersede its older rows, so the cost of an upsert scales with the change, not the table.

Only one job may write to a folder at a time.
"""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shelfspark import runtime
from shelfspark.functions.formulas import sum_columns
from shelfspark.sources.filesystem import Location, TempFolderManager, escape_glob

_MAX_LAYERS = 12

# Retain the layers of this many recent commits for readers still using an older snapshot.
_RETAINED_COMMITS = 10

# Up to this size, Spark picks the join strategy from file sizes. Above it, the changed keys are
# measured to decide whether to broadcast them.
_SMALL_LAYER_BYTES = 8 << 20

# In a table sorted by key, small pages let Parquet skip most data when filtering on that key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 512}

_METADATA_FIELDS = (
    StructField("_layer", LongType()),
    StructField("_deleted", BooleanType()),
)


@dataclass(frozen=True)
class LiveTable:
    """A table definition: its name, schema and the ``key`` columns that upserts match on."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    is_sorted: bool = False


class _Layer(NamedTuple):
    number: int
    folder: str
    size: int


class LiveFolder:
    """A folder of live tables; by default a new one under ``spark.checkpoint.dir``.

    Attributes:
        version: The number of the commit that is read, or -1 if there is none.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, root or runtime.new_scratch_path(spark))
        commit_files = [
            name for name in (self.root / "commits").names() if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=-1
        )
        manifest = self._commit_file(self.version).read_json() if commit_files else {}
        self._layers = {
            name: [_Layer(*entry) for entry in layers]
            for name, layers in manifest.items()
        }
        self._own_folders = TempFolderManager()
        self._recent_folders: deque[set[str]] = deque(maxlen=_RETAINED_COMMITS)

    @property
    def is_new(self) -> bool:
        """Whether nothing has been committed yet."""
        return self.version < 0

    def _commit_file(self, version: int) -> Location:
        return self.root / "commits" / f"{version:012d}.json"

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[None]:
        """Atomically commit the changes made in a ``with`` block, or roll them back if it fails."""
        version = self.version + 1 if version is None else version
        previous_layers = dict(self._layers)
        try:
            yield
            self._commit_file(version).publish_json(self._layers)
        except BaseException:
            self._layers = previous_layers
            raise
        self.version = version
        active_folders = {
            layer.folder for layers in self._layers.values() for layer in layers
        }
        self._recent_folders.append(active_folders)
        self._own_folders.remove_except(set().union(*self._recent_folders))

    def has(self, table: LiveTable) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._layers

    def read(self, table: LiveTable, key_filter: str = "true") -> DataFrame:
        """Read the rows whose key matches ``key_filter``, including uncommitted changes."""
        if not self.has(table):
            return runtime.create_small_dataframe(self.spark, [], table.schema)
        df = self._latest(table, self._layers[table.name], key_filter)
        return df.filter("NOT _deleted").select(*table.schema.names)

    def replace(self, table: LiveTable, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        active_df = df.withColumn("_deleted", F.lit(False))
        self._layers[table.name] = [self._write(table, active_df, 0)]

    def upsert(
        self, table: LiveTable, df: DataFrame, delete_keys_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, or append it if the table has no key.

        Existing rows for the keys in ``delete_keys_df`` are deleted even if ``df`` has no rows for them.
        """
        changes_df = df.withColumn("_deleted", F.lit(False))
        if delete_keys_df is not None and self.has(table):
            tombstones_df = delete_keys_df.select(
                *table.key, F.lit(True).alias("_deleted")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._stack(table, changes_df)

    def add(
        self, table: LiveTable, increments_df: DataFrame, key_filter: str = "true"
    ) -> None:
        """Add ``increments_df`` to the non-key columns, deleting rows whose totals are all 0.

        ``increments_df`` should be materialized. ``key_filter`` limits the scan and must match every
        key in ``increments_df``.
        """
        measure_cols = [name for name in table.schema.names if name not in table.key]
        keys_df = _alias_key_columns(table, increments_df)
        existing_df = self.read(table, key_filter).join(
            keys_df, _build_join_condition(table), "left_semi"
        )
        totals_df = (
            existing_df.unionByName(increments_df)
            .groupBy(*table.key)
            .agg(*sum_columns(*measure_cols))
        )
        is_all_zero = F.expr(" AND ".join(f"{name} = 0" for name in measure_cols))
        self._stack(table, totals_df.withColumn("_deleted", is_all_zero))

    def _stack(self, table: LiveTable, changes_df: DataFrame) -> None:
        layers = self._layers.get(table.name, [])
        layers = [
            *layers,
            self._write(table, changes_df, layers[-1].number + 1 if layers else 0),
        ]
        if len(layers) > _MAX_LAYERS:
            layers = self._merge(table, layers)
        self._layers[table.name] = layers

    def _write(self, table: LiveTable, df: DataFrame, layer_number: int) -> _Layer:
        folder = self._own_folders.new(self.root / table.name, f"layer-{layer_number}")
        location = self.root / table.name / folder
        typed_df = df.withColumn("_layer", F.lit(layer_number)).to(
            _build_storage_schema(table)
        )
        output_df = (
            typed_df.sortWithinPartitions(*table.key) if table.is_sorted else typed_df
        )
        output_df.write.options(
            **(_SMALL_PAGE_OPTIONS if table.is_sorted else {})
        ).parquet(location.path)
        return _Layer(layer_number, folder, location.size())

    def _scan(self, table: LiveTable, layers: list[_Layer]) -> DataFrame:
        paths = (
            escape_glob((self.root / table.name / layer.folder).path)
            for layer in layers
        )
        return self.spark.read.schema(_build_storage_schema(table)).parquet(*paths)

    def _latest(
        self, table: LiveTable, layers: list[_Layer], key_filter: str = "true"
    ) -> DataFrame:
        """Return the rows and tombstones in ``layers`` that are not superseded by a newer layer."""
        df = self._scan(table, layers).filter(key_filter)
        newer_layers = layers[1:]
        if not table.key or not newer_layers:
            return df
        by_key = self._scan(table, newer_layers).filter(key_filter).groupBy(*table.key)
        changed_keys_df = _alias_key_columns(
            table, by_key.agg(F.max("_layer").alias("last")), "last"
        )
        if sum(
            layer.size for layer in newer_layers
        ) > _SMALL_LAYER_BYTES and runtime.can_broadcast(changed_keys_df):
            changed_keys_df = F.broadcast(changed_keys_df)
        return df.join(
            changed_keys_df,
            _build_join_condition(table) & F.expr("last > _layer"),
            "left_anti",
        )

    def _merge(self, table: LiveTable, layers: list[_Layer]) -> list[_Layer]:
        """Compact the newest layers into one, without rewriting much larger older layers."""
        start = len(layers) - 2
        while start and layers[start - 1].size <= 2 * sum(
            layer.size for layer in layers[start:]
        ):
            start -= 1
        df = self._latest(table, layers[start:])
        df = df if start else df.filter("NOT _deleted")
        return [*layers[:start], self._write(table, df, layers[-1].number)]


def _build_storage_schema(table: LiveTable) -> StructType:
    return StructType([*table.schema, *_METADATA_FIELDS])


def _alias_key_columns(table: LiveTable, df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        *(f"{name} AS other_{name}" for name in table.key), *extra_cols
    )


def _build_join_condition(table: LiveTable) -> Column:
    return F.expr(" AND ".join(f"{name} <=> other_{name}" for name in table.key))
