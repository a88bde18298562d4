"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new folder under ``data/`` and is committed by a numbered manifest under
``versions/`` that lists the table's active folders. Readers use the latest manifest. Writes never
copy, overwrite or delete existing rows, so their cost is proportional to the data added and
running queries get snapshot isolation. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.dates import month_start
from cohortflow.operators.lookup import (
    bloom_semi_join,
    bloom_anti_join,
    bloom_prefilter,
)
from cohortflow.operators.reshape import last_per_key, null_safe_filter_join
from cohortflow.sources import files
from cohortflow.sources.scratch import new_scratch_dir

_CONCURRENT_WRITES = 6
_CATALOG_LOCK = Lock()

# Maps each table name to the function that builds its DataFrame.
Builders = dict[str, Callable[[], DataFrame]]
# Partition filter of month start dates. A None element selects null dates; None itself selects all months.
Months = Collection[date | None] | None


class TableVersion(NamedTuple):
    """Metadata for a table snapshot. ``last_batch`` is the highest ``batch`` id committed by the writer."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    last_batch: int = -1
    dated_by: str | None = None

    def has_replaced_rows(self) -> bool:
        return bool(self.key) and len(self.folders) > 1


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table.

    Attributes:
        columns: A DDL schema. If set, reading before the first write returns an empty DataFrame.
        dated_by: The column used to partition rows by calendar month. An upsert must not change its value.
    """

    spark: SparkSession
    path: str
    columns: str | None = None
    dated_by: str | None = None

    def version(self, number: int | None = None) -> TableVersion:
        """Load the metadata of the given version, defaulting to the latest."""
        manifest_path = files.find_last_glob_match(
            self.spark,
            f"{self.path}/versions/{'*' if number is None else f'{number:012d}'}.json",
        )
        return (
            TableVersion(**json.loads(files.read_text(self.spark, manifest_path)))
            if manifest_path
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def folders(self) -> list[str]:
        """Return the current version's Parquet folders. Other folders under ``data/`` are historical."""
        return [self._folder(name) for name in self.version().folders]

    def writes(
        self, version: TableVersion, folders: Sequence[str], months: Months = None
    ) -> DataFrame:
        """Read the given folders without merging upserts, including the ``_write`` column that orders the writes."""
        if not (version.schema or self.columns):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        ddl = (
            StructType.fromJson(version.schema).toDDL()
            if version.schema
            else self.columns
        )
        if not folders:
            return self.spark.createDataFrame([], f"{ddl}, _write string").limit(0)
        reader = self.spark.read.schema(f"{ddl}, _write string, _month date").option(
            "basePath", self._folder("")
        )
        df = reader.parquet(*map(self._folder, folders))
        month = F.col("_month")
        if months is not None and version.dated_by:
            df = df.filter(
                month.isin(*filter(None, months))
                | (month.isNull() & F.lit(None in months))
            )
        return df.drop("_month")

    def read(self, months: Months = None) -> DataFrame:
        """Read the current snapshot, optionally pruning a partitioned table to ``months``."""
        version = self.version()
        if not version.has_replaced_rows():
            return self.writes(version, version.folders, months).drop("_write")
        base, upserts = (
            self.writes(version, folders, months)
            for folders in (version.folders[:1], version.folders[1:])
        )
        unchanged = bloom_anti_join(base, upserts, version.key)
        return unchanged.unionByName(last_per_key(upserts, version.key, "_write")).drop(
            "_write"
        )

    def lookup(
        self,
        lookup_keys: DataFrame,
        column: str,
        months: Months = None,
        version: TableVersion | None = None,
        having: str | None = None,
    ) -> DataFrame:
        """Return the rows whose ``column`` value appears in ``lookup_keys``, using a single table scan.

        Non-matching rows are filtered out before any shuffle. If ``column`` is not part of the upsert key, however,
        all rows upserted since the last compaction are shuffled, as in ``read``, because any could supersede a match.

        Args:
            having: A column that must be non-null in the result, and that upserts never reset to null.
                Files in which it is entirely null are skipped.
        """
        version = version or self.version()

        def scan(folders: Sequence[str]) -> DataFrame:
            df = self.writes(version, folders, months)
            return df.filter(F.isnotnull(having)) if having else df

        if not version.has_replaced_rows():
            return bloom_semi_join(scan(version.folders), lookup_keys, column).drop(
                "_write"
            )
        if column in version.key:
            return last_per_key(
                bloom_semi_join(scan(version.folders), lookup_keys, column),
                version.key,
                "_write",
            ).drop("_write")
        base = bloom_prefilter(scan(version.folders[:1]), lookup_keys, column)
        latest = last_per_key(
            base.unionByName(scan(version.folders[1:])), version.key, "_write"
        )
        return bloom_semi_join(latest, lookup_keys, column).drop("_write")

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return a DataFrame over the written data."""
        version = self.version()._replace(schema=df.schema.jsonValue())
        folders = [self._write(df, version)]
        self._announce(version._replace(folders=folders), batch)
        return self.writes(version, folders).drop("_write")

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows. Streaming jobs pass their micro-batch id as ``batch`` to make replays idempotent."""
        if batch is None or batch > self.version().last_batch:
            self._extend(df, (), batch)

    def upsert(self, df: DataFrame, *key: str) -> None:
        """Insert or update rows without rewriting existing data. ``df`` must be unique on ``key``."""
        self._extend(df, key)

    def upsert_changed(self, df: DataFrame, *key: str, months: Months = None) -> None:
        """Upsert only new or changed rows. ``df`` must fall within ``months`` and be cheap to re-read."""
        self.upsert(
            null_safe_filter_join(
                df, self.lookup(df, key[0], months), df.columns, "left_anti"
            ),
            *key,
        )

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._announce(self.version()._replace(folders=()))

    def compact(self) -> None:
        """Compact the table into one folder to speed up reads. Run off-peak; no job calls this automatically."""
        if len(self.folders()) > 1:
            self.replace(self.read())

    def _extend(
        self, df: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> None:
        current = self.version()
        if (
            current.folders
            and df.schema.simpleString()
            != StructType.fromJson(current.schema).simpleString()
        ):
            raise ValueError(
                f"{df.schema.simpleString()} is not the schema of {self.path}"
            )
        if len(current.folders) > 1 and list(current.key) != list(key):
            raise ValueError(
                f"{self.path} was changed by the key {list(current.key)}; compact it before using another"
            )
        version = current._replace(schema=df.schema.jsonValue(), key=key)
        folder = self._write(df, version)
        if not self.writes(version, [folder]).isEmpty():
            self._announce(version._replace(folders=[*current.folders, folder]), batch)
            return
        fs, empty_folder = files.resolve_hadoop_path(self.spark, self._folder(folder))
        fs.delete(empty_folder, True)
        if not current.number:
            self._announce(version)

    def _write(self, df: DataFrame, parent_version: TableVersion) -> str:
        folder = f"_write={parent_version.number + 1:012d}-{uuid4().hex}"
        if dated_by := self.dated_by or parent_version.dated_by:
            rebalanced = df.withColumn("_month", month_start(dated_by)).hint(
                "rebalance", "_month"
            )
            rebalanced.write.parquet(self._folder(folder), partitionBy="_month")
        else:
            df.write.parquet(self._folder(folder))
        return folder

    def _announce(self, pending: TableVersion, batch: int | None = None) -> None:
        """Commit ``pending``, a modified copy of the current version, as the next version."""
        version = pending._replace(
            number=pending.number + 1,
            last_batch=pending.last_batch if batch is None else batch,
            dated_by=self.dated_by or pending.dated_by,
        )
        files.create_text(
            self.spark,
            f"{self.path}/versions/{version.number:012d}.json",
            json.dumps(version._asdict()),
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"


def collect_distinct_months(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct calendar months in ``column``, for partition pruning."""
    return {month for (month,) in df.select(month_start(column)).distinct().collect()}


def _view_definition(table: Table) -> str:
    """Build a standalone SQL query that reads the table's current snapshot directly from its Parquet folders."""
    version = table.version()
    fields = StructType.fromJson(version.schema).fields
    columns = ", ".join(f"`{field.name}`" for field in fields)
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    selects = [f"SELECT {nulls}, 0 AS _write WHERE false"]
    for write_index, folder in enumerate(table.folders(), start=1):
        fs, hadoop_path = files.resolve_hadoop_path(table.spark, folder)
        selects.append(
            f"SELECT {columns}, {write_index} FROM parquet.`{fs.makeQualified(hadoop_path).toString()}`"
        )
    union_sql = " UNION ALL ".join(selects)
    if not version.has_replaced_rows():
        return f"SELECT {columns} FROM ({union_sql})"
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(version.key)} ORDER BY _write DESC)"
    return f"SELECT {columns} FROM (SELECT *, {row_number_sql} AS _age FROM ({union_sql})) WHERE _age = 1"


class Warehouse:
    """A job's tables, stored under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "output")

    def table(
        self, name: str, columns: str | None = None, dated_by: str | None = None
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", columns, dated_by)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents and return a DataFrame over the written data."""
        return self.table(name).replace(df)

    def side_by_side(self, steps: dict[str, Callable]) -> dict:
        """Run independent steps concurrently and return their results keyed by name."""
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(inheritable_thread_target(self.spark)(step))
                for name, step in steps.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def publish_all(self, builders: Builders) -> dict[str, DataFrame]:
        """Build and publish independent tables concurrently."""
        return self.side_by_side(
            {
                name: lambda name=name: self.publish(name, builders[name]())
                for name in builders
            }
        )

    def register(self, name: str, database: str | None = None) -> DataFrame:
        """Register a table's current snapshot as a temporary view, or as a persistent view in ``database``.

        Returns the registered view as a DataFrame.
        """
        with _CATALOG_LOCK:
            if database is None:
                self.read(name).createOrReplaceTempView(name)
                return self.spark.table(name)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {_view_definition(self.table(name))}"
            )
            return self.spark.table(f"`{database}`.`{name}`")
