"""A Parquet table with upsert support. Each load is applied atomically and at most once."""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tickloom.files import HadoopPath
from tickloom.functions.clock import period_number
from tickloom.session import cached
from tickloom.sinks.batches import conform_to_schema, empty

# A load's idempotency key: its name, its micro-batch ID, or None if it is safe to reapply.
LoadId = str | int | None

# Time partition IDs wrap at this value, bounding the partition count despite long histories or bad timestamps.
NUM_TIME_PARTITIONS = 366 * 24


def time_partition_id(time_col: str, minutes: int = 60) -> Column:
    """Return a timestamp's partition ID (hourly by default). A load of recent rows affects few partitions."""
    return pmod(period_number(time_col, minutes), lit(NUM_TIME_PARTITIONS))


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: the applied loads, each partition's directory, and the partitions last rewritten."""

    version: int = 0
    loads: list[str] = field(default_factory=list)
    last_batch: int = -1
    folders: dict[str, str] = field(default_factory=dict)
    changed: list[int] = field(default_factory=list)

    @property
    def file_name(self) -> str:
        return f"{self.version:012d}.json"

    def includes(self, load_id: LoadId) -> bool:
        return (
            load_id <= self.last_batch
            if isinstance(load_id, int)
            else load_id in self.loads
        )

    def after(
        self, load_id: LoadId, cleared_ids: Collection[int], new_dirs: dict[str, str]
    ) -> _Manifest:
        return _Manifest(
            version=self.version + 1,
            loads=[*self.loads, load_id] if isinstance(load_id, str) else self.loads,
            last_batch=load_id if isinstance(load_id, int) else self.last_batch,
            folders={
                partition_id: path
                for partition_id, path in self.folders.items()
                if int(partition_id) not in cleared_ids
            }
            | new_dirs,
            changed=sorted({*cleared_ids, *map(int, new_dirs)}),
        )

    def paths(self) -> set[str]:
        return {f"manifests/{self.file_name}", *self.folders.values()}


class MergedTable:
    """A partitioned copy-on-write table in which each load rewrites only the affected partitions.

    Partitions are written to a new directory under ``data``. A file under ``manifests`` then commits the
    load and records the current directory of every partition. Readers use the latest manifest, so partial
    loads are never visible. Concurrent writers are not supported.

    `partition_expr` maps a row to its partition ID. It must have bounded cardinality, like
    `time_partition_id` or hash buckets.

    A DataFrame read from the table remains a valid snapshot for the next `kept_versions` loads. After that,
    the writer deletes its own superseded files, so a long-running stream does not fill the disk. Data
    orphaned by earlier runs is not deleted, only listed by `unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        kept_versions: int = 100,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.part = partition_expr
        self._root = HadoopPath(spark, path)
        self._manifests = self._root / "manifests"
        self._kept_versions = kept_versions
        self._own_paths: set[str] = set()
        self._own_replaced: deque[set[str]] = deque()

    def _current(self) -> _Manifest:
        names = self._manifests.names()
        return (
            _Manifest(**json.loads((self._manifests / names[-1]).read_text()))
            if names
            else _Manifest()
        )

    def loads(self) -> list[str]:
        """Return the named loads that have been applied, oldest first."""
        return self._current().loads

    def last_changed(self) -> list[int]:
        """Return the IDs of the partitions rewritten by the latest load."""
        return self._current().changed

    def unused_folders(self) -> list[str]:
        """List data directories not in the current manifest. They can be deleted once no reader is using them."""
        referenced_names = {
            partition_dir.split("/")[1]
            for partition_dir in self._current().folders.values()
        }
        data_dir = self._root / "data"
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced_names
        ]

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return [row[0] for row in df.select(self.part).distinct().collect()]

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        partition_dirs = self._current().folders
        selected_ids = (
            partition_dirs.keys()
            if partition_ids is None
            else partition_dirs.keys() & map(str, partition_ids)
        )
        paths = [
            f"{self.path}/{partition_dirs[partition_id]}"
            for partition_id in selected_ids
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty(self.spark, self.schema)
        )

    def replace(
        self, load_id: LoadId, partition_ids: Collection[int], df: DataFrame
    ) -> None:
        """Clear the given partitions and overwrite every partition that has rows in `df`."""
        old_manifest = self._current()
        if old_manifest.includes(load_id):
            return
        relative_dir = f"data/{uuid.uuid4().hex}"
        target_dir = self._root / relative_dir
        df = conform_to_schema(df, self.schema).withColumn("part", self.part)
        df.hint("rebalance", "part").write.partitionBy("part").parquet(target_dir.path)
        new_dirs = {
            name.removeprefix("part="): f"{relative_dir}/{name}"
            for name in target_dir.names()
        }
        new_manifest = old_manifest.after(load_id, set(partition_ids), new_dirs)
        self._manifests.publish(
            new_manifest.file_name, json.dumps(asdict(new_manifest))
        )
        self._retire(old_manifest.paths(), new_manifest.paths())

    def _retire(self, old_paths: set[str], new_paths: set[str]) -> None:
        """Track this writer's superseded paths and delete those past the retention limit."""
        self._own_replaced.append(self._own_paths - new_paths)
        self._own_paths = (self._own_paths & new_paths) | (new_paths - old_paths)
        if len(self._own_replaced) <= self._kept_versions:
            return
        for path in self._own_replaced.popleft():
            parent_dir, _, name = path.rpartition("/")
            is_last_partition = parent_dir.startswith("data/") and (
                self._root / parent_dir
            ).names() == [name]
            (self._root / (parent_dir if is_last_partition else path)).remove()

    def merge(
        self,
        load_id: LoadId,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        find_by: str | None = None,
    ) -> None:
        """Upsert changes. `merge_fn` takes the union of existing rows and changes and returns the rows to store.

        A change normally falls in the same partition as the row it updates. If that is not guaranteed, set
        `find_by` to their join key, and that column is scanned to find the other affected partitions.
        """
        manifest = self._current()
        if manifest.includes(load_id):
            return
        changes_df = conform_to_schema(changes_df, self.schema)
        if not manifest.folders:
            self.replace(load_id, [], merge_fn(changes_df))
            return
        with cached(changes_df):
            affected_df = changes_df
            if find_by:
                keys_df = changes_df.select(find_by).distinct()
                affected_df = changes_df.unionByName(
                    self.read().join(keys_df, find_by, "left_semi")
                )
            partition_ids = self.parts_of(affected_df)
            self.replace(
                load_id,
                partition_ids,
                merge_fn(self.read(partition_ids).unionByName(changes_df)),
            )
