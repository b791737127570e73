"""Tables with idempotent writes, so a failed job can retry without duplicating or losing rows."""

import json
import time
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.files import Files
from tallylog.functions.times import from_instant, minute_bucket, to_instant, utc_date
from tallylog.operators.skew import estimate_task_count
from tallylog.schema import column_names

# Spark's folder name for rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Length of the minute bucket prefix (yyyy-MM-dd-HH-mm) used as the partition value at each grain.
GRAINS = {"day": 10, "hour": 13, "minute": 16}

# How long replaced files are retained, so that in-flight queries can finish.
READER_GRACE_SECONDS = 10 * 60


class Batch(NamedTuple):
    """Idempotency key that lets a table detect a replayed batch."""

    writer: str
    number: int

    @property
    def mark(self) -> str:
        """Hash of the writer name, included in the folder names of all its batches."""
        return sha256(self.writer.encode()).hexdigest()[:16]

    def __str__(self) -> str:
        return f"{self.mark}-{self.number}"


class Layout(NamedTuple):
    """A table's partitioning scheme and the sort order within its files."""

    column: str
    type: str
    value: Column
    sort_by: str


def partition_by_date(time_column: str) -> Layout:
    """Return a layout partitioned by the date of a timestamp column."""
    return Layout("log_date", "date", utc_date(time_column), time_column)


def partition_by_time(time_column: str, grain: str) -> Layout:
    """Return a layout partitioned by the ``day``, ``hour`` or ``minute`` of a timestamp column."""
    period = F.substring(minute_bucket(F.col(time_column)), 1, GRAINS[grain])
    return Layout(f"log_{grain}", "string", period, time_column)


class Table(Protocol):
    """Interface for tables that jobs read from and append to."""

    def read(self) -> DataFrame: ...

    def holds(self, batch_id: Batch) -> bool: ...

    def append(self, df: DataFrame, batch_id: Batch | None = None) -> None: ...


def read_table_definition(spark: SparkSession, path: str) -> dict | None:
    """Return a table's stored ``schema``, ``divided_by`` and ``keys``, or None if absent."""
    fs = Files(spark, path)
    definition_path = f"{path}/_table.json"
    return (
        json.loads(fs.read_text(definition_path))
        if fs.exists(definition_path)
        else None
    )


class FileTable:
    """A partitioned Parquet table with atomic, idempotent writes.

    Spark's overwrite mode deletes before it writes, and its append mode duplicates a replayed
    batch. Each write therefore gets its own subpartition, ``<column>=<value>/write=<id>/``, which
    becomes visible once its commit marker exists in ``_commits/``. An append's marker is empty; a
    rewrite's lists the folders it replaces. Use `read`, since scanning the path directly would
    also include replaced and uncommitted folders.

    Any number of jobs may append concurrently, alongside at most one that rewrites. Input
    DataFrames must contain the columns in ``schema``; extra columns are dropped.
    """

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: Layout | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout
        self._options = dict(options or {})
        self._files = Files(spark, path)
        self._read_marker = lru_cache(256)(self._files.read_text)
        self._run = uuid4().hex[:12]
        self._replaced_here: deque[tuple[float, str]] = deque()

    def holds(self, batch_id: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id is not None and bool(
            self._files.names(f"{self.path}/_commits/{batch_id}")
        )

    def folders(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Return active folders by partition value. An unpartitioned table uses the key ``""``."""
        grouped: dict[str, list[str]] = {}
        for folder in self._committed(partitions)[0]:
            grouped.setdefault(folder.rpartition("/")[0].partition("=")[2], []).append(
                folder
            )
        return grouped

    def partitions(self) -> list[str]:
        """Return the partition values that have a folder, as strings."""
        if not self.layout:
            return [""]
        return [
            name.partition("=")[2]
            for name in self._files.names(self.path)
            if "=" in name
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values for the rows in ``df``."""
        if not self.layout:
            return [] if df.isEmpty() else [""]
        value = F.coalesce(self.layout.value.cast("string"), F.lit(NULL_PARTITION))
        return sorted(row[0] for row in df.select(value).distinct().collect())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read current rows with the partition column, pruning partitions before listing files."""
        return self._load(self._committed(partitions)[0])

    def append(self, df: DataFrame, batch_id: Batch | None = None) -> None:
        """Append rows, unless ``batch_id`` has already been committed."""
        if not self.holds(batch_id):
            self._commit(self._write(df, batch_id, "add"), [])

    def append_bulk(self, df: DataFrame) -> None:
        """Append a DataFrame of any size. It is read three times, so it should be cheap to compute.

        Each write task sorts all of its rows, so large inputs are first range-partitioned evenly.
        """
        if self.layout and (num_tasks := estimate_task_count(df)) > 1:
            # The last two keys spread skewed timestamps, and even duplicate rows, across ranges.
            range_keys = [
                self.layout.sort_by,
                F.hash(*column_names(self.schema)),
                "_origin",
            ]
            tagged_df = df.withColumn("_origin", F.spark_partition_id())
            df = tagged_df.repartitionByRange(num_tasks, *range_keys).drop("_origin")
        self.append(df)

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        self.rewrite(partitions, lambda _: df)

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: Batch | None = None,
        balance: bool = True,
    ) -> None:
        """Apply ``transform`` to the given partitions and rewrite them as evenly sized files.

        Rows appended concurrently by other jobs are preserved. If the transform only filters rows,
        pass ``balance=False`` to avoid a shuffle.
        """
        if (partitions is not None and not partitions) or self.holds(batch_id):
            return
        active, replaced = self._committed(partitions)
        new_df = transform(self._load(active))
        write_id = self._write(
            self.balance(new_df) if balance else new_df, batch_id, "new"
        )
        if not set(active) <= set(self._committed(partitions)[0]):
            raise RuntimeError(
                f"another job has rewritten {self.path}; nothing was changed"
            )
        # Readers discover commit markers through folders, so even an emptied partition needs one.
        for folder in {_sibling_write_path(old, write_id) for old in active}:
            self._files.make_folder(f"{self.path}/{folder}")
        # List previously replaced folders again, since their replacements may be deleted first.
        self._commit(write_id, active + replaced)
        self._replaced_here.extend(
            (time.monotonic(), old) for old in active if self._run in old
        )
        self.delete_replaced(READER_GRACE_SECONDS)

    def balance(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions produce one file and large ones produce several."""
        if not self.layout:
            return df.hint("rebalance")
        column = self.layout.column
        return df.withColumn(column, self.layout.value).hint("rebalance", column)

    def delete_replaced(self, grace_seconds: float = 0) -> None:
        """Delete folders this instance wrote and then replaced at least ``grace_seconds`` ago."""
        while (
            self._replaced_here
            and time.monotonic() - self._replaced_here[0][0] >= grace_seconds
        ):
            _, folder = self._replaced_here.popleft()
            self._files.remove(f"{self.path}/{folder}")
            # An unpartitioned write has no other folders, and no batch ID depends on this marker.
            if folder.startswith("write=unnamed"):
                self._files.remove(self._marker(folder.removeprefix("write=")))

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted folders. Only delete them while no job is writing."""
        unused = set(self._listed(None)) - set(self._committed(None)[0])
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _listed(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None or (not self.layout and "" in partitions):
            entries = self._files.names(self.path, depth=2 if self.layout else 1)
        else:
            prefixes = [
                f"{self.layout.column}={value}" for value in sorted(set(partitions))
            ]
            entries = [
                f"{p}/{n}"
                for p in prefixes
                for n in self._files.names(f"{self.path}/{p}")
            ]
        return [folder for folder in entries if "write=" in folder]

    def _committed(
        self, partitions: Collection[str] | None
    ) -> tuple[list[str], list[str]]:
        """Return the committed folders as ``(active, replaced)``."""
        self._require_same("divided_by")
        write_ids = {
            folder: folder.rpartition("write=")[2]
            for folder in self._listed(partitions)
        }
        committed = {
            w for w in set(write_ids.values()) if self._files.exists(self._marker(w))
        }
        # A rewrite committed during the listing applies only where its own folder was listed.
        replaced = {
            old
            for write_id in committed
            if write_id.endswith("new")
            for old in self._read_marker(self._marker(write_id)).splitlines()
            if _sibling_write_path(old, write_id) in write_ids
        }
        active = [
            f for f, w in write_ids.items() if w in committed and f not in replaced
        ]
        return active, [folder for folder in write_ids if folder in replaced]

    def _load(self, folders: list[str]) -> DataFrame:
        schema = self.schema + (
            f", {self.layout.column} {self.layout.type}" if self.layout else ""
        )
        if not folders:
            no_rows = F.inline(F.lit(None).cast(f"array<struct<{schema}>>"))
            return self.spark.range(0).select(no_rows).limit(0)
        reader = self.spark.read.options(**self._options).schema(
            f"{schema}, write string"
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.load(paths, "parquet", basePath=self.path).drop("write")

    def _write(self, df: DataFrame, batch_id: Batch | None, kind: str) -> str:
        """Write rows to their final folders without committing, and return the write ID."""
        if not self._require_same("schema", "divided_by", "keys"):
            with suppress(FileExistsError):
                self._files.publish_text(
                    f"{self.path}/_table.json", json.dumps(self._definition())
                )
        attempt_id = uuid4().int % 2**31
        write_id = f"{batch_id or 'unnamed'}.{self._run}-{attempt_id:x}-{kind}"
        df = df.select(*column_names(self.schema), F.lit(write_id).alias("write"))
        partition_cols = []
        if self.layout:
            partition_cols = [self.layout.column]
            df = df.withColumn(self.layout.column, self.layout.value)
            df = df.sortWithinPartitions(*partition_cols, "write", self.layout.sort_by)
        # Concurrent writers to the same path must not share or delete each other's staging files.
        committer_options = {
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        writer = df.write.options(**self._options, **committer_options).partitionBy(
            *partition_cols, "write"
        )
        writer.save(self.path, "parquet", "append")
        self._files.remove(f"{self.path}/_temporary/{attempt_id}")
        return write_id

    def _commit(self, write_id: str, replaced: list[str]) -> None:
        self._files.publish_text(self._marker(write_id), "\n".join(replaced))

    def _marker(self, write_id: str) -> str:
        return f"{self.path}/_commits/{write_id.replace('.', '/')}"

    def _definition(self) -> dict:
        partition_col = self.layout and self.layout.column
        return {
            "schema": self.schema,
            "divided_by": partition_col,
            "keys": list(self.keys),
        }

    def _require_same(self, *fields: str) -> bool:
        """Validate ``fields`` against the stored definition and return whether the table exists.

        Opening a table with a mismatched definition would lose rows or columns.
        """
        stored = read_table_definition(self.spark, self.path)
        expected = self._definition()
        for field in fields if stored else ():
            if stored[field] != expected[field]:
                raise ValueError(
                    f"{self.path} has {field} {stored[field]}, not {expected[field]}"
                )
        return stored is not None


def _sibling_write_path(folder: str, write_id: str) -> str:
    """Return the path for ``write_id`` in the same partition as ``folder``."""
    return f"{folder.rpartition('write=')[0]}write={write_id}"


@dataclass(frozen=True)
class ConnectorTable:
    """A table in an external store, accessed through the store's Spark connector.

    Replayed batches are written again. This is safe in stores such as Cassandra, where inserts
    are upserts by key.
    """

    spark: SparkSession
    source: str
    schema: str
    options: Mapping[str, str]

    def read(self) -> DataFrame:
        df = self.spark.read.format(self.source).options(**self.options).load()
        return self._converted(df, "timestamp", from_instant)

    def holds(self, batch_id: Batch) -> bool:
        return False

    def append(self, df: DataFrame, batch_id: Batch | None = None) -> None:
        writer = self._converted(df, "timestamp_ntz", to_instant).write
        writer.format(self.source).options(**self.options).mode("append").save()

    def _converted(
        self, df: DataFrame, time_type: str, convert: Callable[[Column], Column]
    ) -> DataFrame:
        df = df.select(*column_names(self.schema))
        time_cols = [name for name, data_type in df.dtypes if data_type == time_type]
        return df.withColumns({name: convert(F.col(name)) for name in time_cols})
