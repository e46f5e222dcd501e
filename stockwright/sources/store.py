"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failed job
loses the table and a job cannot overwrite its own input. Here each write goes to a new directory
and is committed by a small numbered manifest that lists the table's directories::

    <table>/data/<random id>/...      immutable Parquet files
    <table>/versions/0000000007.json  manifest; the latest defines the current table

Nothing is ever deleted; :meth:`PartitionedTable.unused_folders` lists candidates for cleanup. All
manifests must be retained. Only one application may write to a table at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.functions.arithmetic import fill_null
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.files import Location
from stockwright.sources.schemas import MissingInputError, create_empty_df
from stockwright.sources.scratch import create_scratch_folder

# JSON-serializable marker of the writer's progress through its input, such as a batch ID.
MetadataValue = int | str | list | dict | None

# Concurrent steps write their data files in parallel, but their commits are serialized.
_PUBLISH_LOCK = Lock()


def _month_partition(date_column: str) -> Column:
    return fill_null(F.trunc(date_column, "month").cast("string"), "undated")


def list_month_partitions(df: DataFrame, date_column: str) -> list[str]:
    """Return the distinct month partitions in ``df``. One row per month is safe to collect."""
    return [
        month
        for (month,) in df.select(_month_partition(date_column)).distinct().collect()
    ]


def _merge_layers(layers: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge layers, given oldest first, taking each key's rows from the newest layer that has it."""
    return reduce(
        lambda old, new: new.unionByName(
            old.join(new, list(key), "left_anti") if key else old
        ),
        layers,
    )


class PartitionedTable:
    """A versioned table of named partitions: a single one, or one per month, append or layer."""

    def __init__(self, location: Location) -> None:
        self.location = location

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def mark(self) -> MetadataValue:
        """Return the progress marker committed atomically with the latest write."""
        return self._current()["mark"]

    def folders(self) -> dict[str, str]:
        """Return each partition's current directory, for tools that read the files directly."""
        return self._paths(self._current())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded versions and of failed or in-progress writes."""
        referenced = {
            directory.split("/")[0] for directory in self._current()["parts"].values()
        }
        data_dir = self.location / "data"
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        *,
        if_missing: StructType | str | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or of some ``partitions``, unaffected by later writes.

        If the table does not exist, return an empty DataFrame with the ``if_missing`` schema, or
        raise :class:`MissingInputError` if no schema is given.
        """
        manifest = self._current()
        spark = self.location.spark
        if not manifest["number"]:
            if if_missing is None:
                raise MissingInputError(
                    f"no table has been stored at {self.location.path}"
                )
            return create_empty_df(spark, if_missing)
        schema = StructType.fromJson(manifest["schema"])
        partition_paths = self._paths(manifest)
        selected = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & set(partitions)
        )
        if not selected:
            return create_empty_df(spark, schema)
        paths = [partition_paths[partition] for partition in sorted(selected)]
        if manifest["csv"]:
            return read_csv(spark, paths, schema)
        if key := manifest.get("key"):
            return _merge_layers(map(spark.read.schema(schema).parquet, paths), key)
        return spark.read.schema(schema).parquet(*paths)

    def replace(
        self, df: DataFrame, mark: MetadataValue = None, *, as_csv: bool = False
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Use ``as_csv`` for consumers that cannot read Parquet.
        """
        self._publish(
            df, {"all": self._write(df, as_csv)}, mark, dropped=None, as_csv=as_csv
        )

    def append_once(self, partition: str, df: DataFrame) -> None:
        """Idempotently append ``df`` as ``partition``. If it exists, nothing is computed or changed."""
        if partition not in self._current()["parts"]:
            self._publish(df, {partition: self._write(df)})

    def replace_months(
        self,
        df: DataFrame,
        date_column: str,
        months_to_clear: Collection[str] = (),
        mark: MetadataValue = None,
    ) -> None:
        """Overwrite the month partitions present in ``df``, leaving the others untouched.

        Partitions in ``months_to_clear`` are dropped even if ``df`` has no rows for them.
        """
        partitioned_df = df.withColumn("part", _month_partition(date_column)).hint(
            "rebalance", "part"
        )
        directory = uuid4().hex
        target = self.location / f"data/{directory}"
        partitioned_df.write.partitionBy("part").parquet(target.path)
        new_partitions = {
            name.removeprefix("part="): f"{directory}/{name}" for name in target.names()
        }
        self._publish(df, new_partitions, mark=mark, dropped=months_to_clear)

    def add_layer(
        self, df: DataFrame, key: Sequence[str], mark: MetadataValue, *, upsert: bool
    ) -> None:
        """Add ``df`` as a layer sorted by ``key``. With ``upsert``, replace all rows of its keys.

        Older layers that are not much larger are compacted into the new one, as in an LSM tree. Both
        the number of layers and the write amplification grow logarithmically with table size.
        """
        manifest = self._current()
        reader = self.location.spark.read.schema(df.schema)
        directory = self._write(df.sortWithinPartitions(*key))
        merge_key = key if upsert else ()
        layers = [reader.parquet(f"{self.location.path}/data/{directory}")]
        row_count, compacted = layers[0].count(), []
        # Layer names have the form "<version>-<input row count>".
        for partition, path in sorted(self._paths(manifest).items(), reverse=True):
            older_row_count = int(partition.partition("-")[2])
            if older_row_count > 2 * row_count:
                break
            layers.insert(0, reader.parquet(path))
            compacted.append(partition)
            row_count += older_row_count
        if compacted:
            directory = self._write(_merge_layers(layers, merge_key).orderBy(*key))
        new_partitions = {f"{manifest['number'] + 1:010d}-{row_count}": directory}
        self._publish(df, new_partitions, mark, dropped=compacted, key=merge_key)

    def _write(self, df: DataFrame, as_csv: bool = False) -> str:
        directory = uuid4().hex
        path = f"{self.location.path}/data/{directory}"
        if as_csv:
            write_csv(df, path)
        else:
            df.write.parquet(path)
        return directory

    def _paths(self, manifest: dict) -> dict[str, str]:
        data_dir = f"{self.location.path}/data"
        return {
            partition: f"{data_dir}/{directory}"
            for partition, directory in manifest["parts"].items()
        }

    def _version_file(self, version: int) -> Location:
        return self.location / f"versions/{version:010d}.json"

    def _current(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if (
            latest := bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        ):
            return json.loads(self._version_file(latest).read_text())
        return {"number": 0, "parts": {}, "mark": None}

    def _publish(
        self,
        df: DataFrame,
        new_partitions: Mapping[str, str],
        mark: MetadataValue = None,
        dropped: Collection[str] | None = (),
        as_csv: bool = False,
        key: Sequence[str] = (),
    ) -> None:
        """Commit a version that adds ``new_partitions`` and removes ``dropped`` (all if ``None``)."""
        with _PUBLISH_LOCK:
            previous = self._current()
            retained = (
                () if dropped is None else previous["parts"].keys() - set(dropped)
            )
            manifest = {
                "number": previous["number"] + 1,
                "mark": mark,
                "parts": {name: previous["parts"][name] for name in retained}
                | dict(new_partitions),
                "schema": df.schema.jsonValue(),
                "csv": as_csv,
                "key": key,
            }
            self._version_file(manifest["number"]).create_text(
                json.dumps(manifest, sort_keys=True)
            )


class Store:
    """A directory of tables. Without ``root``, it uses scratch space deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else Location(spark, root)
        )

    def table(self, name: str) -> PartitionedTable:
        return PartitionedTable(self.root / name)

    def read(
        self, name: str, *, if_missing: StructType | str | None = None
    ) -> DataFrame:
        return self.table(name).read(if_missing=if_missing)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it as a temp view and return the stored rows."""
        self.table(name).replace(df)
        return self.register_view(name)

    def register_view(self, name: str) -> DataFrame:
        """Register the table's current snapshot as the temp view ``name`` and return it."""
        stored_df = self.read(name)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def names(self) -> list[str]:
        """List the tables directly under the root directory."""
        return [name for name in self.root.names() if self.table(name).exists()]
