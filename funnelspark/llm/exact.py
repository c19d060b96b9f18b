"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents meet it in a sort-merge anti-join
that leaves the index where it lies, and digests not seen before are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"


def digest(text: Column) -> Column:
    """SHA-256 of the text with every run of ASCII blanks made one space; null counts as empty."""
    return F.unhex(F.sha2(F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), "utf-8"), 256))


class DigestIndex:
    """A table ``name`` with each known text's ``digest`` and the ``keep_id`` of the row that stays.

    The table outlives the session where its files lie at ``path``: opening it again with the same
    path and number of buckets continues from them.  One job at a time may add documents.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        place = path.replace("'", "\\'")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'""")

    def add(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Enter ``docs`` and return a row for each: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
        and ``text_sha256``.

        Of equal texts the one already in the index stays, else the row with the smallest doc_id; one
        of the rows if several have that doc_id.  ``group_size`` counts the equal texts of ``docs``.
        A null doc_id stays only if no equal text has one.  Adding the same documents again changes
        nothing, so a job that was stopped can be repeated.
        """
        checkpoint_dir(self.spark)
        rows = docs.select("doc_id", digest(F.col(text)).alias("digest")).checkpoint()
        groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        unseen = groups.join(self.spark.table(self.name).hint("merge"), "digest", "left_anti")
        (unseen.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.name, format="parquet", mode="append", path=self.path))
        self.spark.catalog.refreshTable(self.name)
        known = groups.select("digest", "group_size").join(self.spark.table(self.name).hint("merge"), "digest")
        # joined by the hex form, not by the bucketed column: so both sides are shuffled and Spark can
        # split the partition of a text that a large share of the rows have
        known, rows = (df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest") for df in (known, rows))
        first = F.row_number().over(W.partitionBy("text_sha256", "doc_id").orderBy("group_size")) == 1
        return (rows.join(known, "text_sha256")
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & first)
                .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
