"""Landed raw tables: one parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "crm_events", "crm_leads", "crm_pipelines", "crm_users", "advisor_roster",
    "intake_files", "intake_cells",
)


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str) -> tuple:
    """Name, size and time of every file of the landed tables, which tells whether any has changed."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in TABLES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(hadoop)
        for f in fs.listStatus(path) if fs.exists(path) else ():
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(found)


class Tables:
    """Lazy accessors for the landed tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
