"""Tables on shared storage that take small additions, for streams and repeated exports.

Both kinds only ever add folders, one for each batch, and a batch counts once its folder is complete.  So a
job can stop anywhere and repeat its last batch, and readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from funnelspark.operators.crm import newest
from funnelspark.sources.files import complete_folders

BUCKET = "key_bucket"


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class KeyedTable:
    """One record for each key: the one that is greatest by ``order``, in whatever order batches arrive.

    A batch writes its own records only.  They lie in folders by hash of the column ``near``, so that
    reading the records near some values opens their folders alone.  :meth:`compact` merges what has
    gathered; its result replaces the batches it holds for later readers.  ``buckets`` stays the same for the
    table's life: as many as keep a folder small, but no more, as every batch writes to all of them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: list[str], order: list[str],
                 near: str | None = None, buckets: int = 8):
        self.spark, self.path, self.schema, self.keys, self.order = spark, path, _schema(schema), keys, order
        self.near, self.buckets = near or keys[0], buckets

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return newest(rows.select(*self.schema.names), self.keys, self.order)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # rebalancing splits the folder of a value that many records are near
        (rows.withColumn(BUCKET, self._bucket(self.near)).hint("rebalance", BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/{folder}"))

    def add(self, batch: int, rows: DataFrame) -> None:
        """Enter a batch; entering it again changes nothing.  Numbers grow from batch to batch."""
        self._write(self._newest(rows.select(*self.schema.names)), f"part=batch{batch:012d}")

    def _folders(self) -> list[str]:
        names = complete_folders(self.spark, self.path)
        merged = max((n for n in names if n.startswith("part=merged")), default="")
        return [n for n in names if n == merged or n.startswith("part=batch") and n[-12:] > merged[-12:]]

    def compact(self) -> None:
        """Merge all batches so far into one folder."""
        last = max((n[-12:] for n in self._folders()), default=None)
        if last:
            self._write(self.read(), f"part=merged{last}")

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """The newest record of every key; with ``near``, of the keys near its values only."""
        folders = [f"{self.path}/{n}" for n in self._folders()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(StructType([*self.schema]).add(BUCKET, IntegerType())).option("basePath", self.path).parquet(*folders)
        if near is not None:
            # as many numbers as there are buckets at most
            wanted = near.select(self._bucket(near.columns[0]).alias("b")).distinct().collect()
            rows = rows.where(F.col(BUCKET).isin([r.b for r in wanted]))
            rows = rows.join(near.select(F.col(near.columns[0]).alias(self.near)), self.near, "left_semi")
            return self._newest(rows)
        # a table that outgrows the session's shuffle partitions gets more of them, so that no task grows with it
        parts = 2 * rows.rdd.getNumPartitions()
        if parts > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(parts, *self.keys)
        return self._newest(rows)


class GroupedTable:
    """Rows in groups that are replaced as a whole, such as the history of a lead or the rows of a workbook.

    A batch writes the new rows of the groups it touches and then the list of these groups.  A group's
    rows are those of the latest batch that lists it, also if there are none.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, group: str):
        self.spark, self.path, self.schema, self.group = spark, path, _schema(schema), group

    def has(self, batch: int) -> bool:
        return f"batch={batch:012d}" in complete_folders(self.spark, f"{self.path}/groups")

    def replace(self, batch: int, groups: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of ``groups``; doing it again changes nothing.  Numbers grow from batch to batch."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/rows/batch={batch:012d}")
        groups.select(self.group).distinct().write.mode("overwrite").parquet(f"{self.path}/groups/batch={batch:012d}")

    def read(self) -> DataFrame:
        """The current rows of all groups."""
        names = complete_folders(self.spark, f"{self.path}/groups")
        if not names:
            return self.spark.createDataFrame([], self.schema)

        def parts(kind: str, schema: StructType) -> DataFrame:
            base = f"{self.path}/{kind}"
            return self.spark.read.schema(schema.add("batch", LongType())).option("basePath", base).parquet(*(f"{base}/{n}" for n in names))

        latest = parts("groups", StructType([self.schema[self.group]])).groupBy(self.group).agg(F.max("batch").alias("batch"))
        return parts("rows", StructType([*self.schema])).join(latest, [self.group, "batch"]).select(*self.schema.names)
