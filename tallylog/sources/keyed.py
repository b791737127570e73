"""A file-backed table with one row per key, for results that later batches update."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.operators.ranking import latest_by_key
from tallylog.schema import column_names
from tallylog.scratch import materialize, scratch_scope
from tallylog.sources.tables import Batch, FileTable, Layout


class KeyedTable(FileTable):
    """A copy-on-write table whose upserts rewrite only the affected partitions.

    The files always contain the current rows, so partitioning should be fine-grained enough that a
    batch rewrites little data. The keys must determine a row's partition. On a key conflict, the
    row with the greater ``order_by`` value is kept, with ties going to the later write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        layout: Layout | None = None,
        order_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, layout or partition_by_hash(keys))
        self.keys = list(keys)
        self._order_by = list(order_by)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current row for each key, optionally limited to the given partitions."""
        return super().read(partitions).drop(self.layout.column)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Delegate to `upsert` so that keys stay unique."""
        self.upsert(df, batch)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Insert or replace rows, and delete the keys of input rows matching ``delete_where``.

        Replaying an already committed batch is a no-op.
        """
        if self.holds(batch):
            return
        should_keep = (
            F.lit(True) if delete_where is None else ~delete_where.eqNullSafe(True)
        )
        columns = column_names(self.schema)

        def merge(target: DataFrame) -> DataFrame:
            existing = target.select(
                *columns, F.lit(True).alias("_stays"), F.lit(0).alias("_turn")
            )
            combined = existing.unionByName(changes.withColumn("_turn", F.lit(1)))
            return latest_by_key(
                combined, self.keys, [*self._order_by, "_turn"]
            ).filter("_stays")

        with scratch_scope():
            changes = materialize(df.select(*columns, should_keep.alias("_stays")))
            self.rewrite(self.partitions_of(changes), merge, batch)


def partition_by_hash(keys: Sequence[str], num_shards: int = 32) -> Layout:
    """Return a layout with a fixed number of hash partitions, for keys with no time component."""
    shard = F.pmod(F.xxhash64(*keys), F.lit(num_shards)).cast("int")
    return Layout(f"shard_of_{num_shards}", "int", shard, keys[0])
