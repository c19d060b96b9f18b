"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is written before the next stage
reads it, so a stage that fails can be run again from its predecessor's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm import language, lines, packing, quality, simhash
from funnelspark.llm.batches import held_out
from funnelspark.llm.queries import tokenizer_file
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go, null and empty texts among them.

    Rows are judged one by one, so repeated ones stay or go together.
    """
    prototypes = language.learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), prototypes)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model accepts; a null text is judged as an empty one.

    With no labels for the documents at hand nothing can be learned, and all of them go.
    """
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = quality.score_quality(docs.select(F.struct(*docs.columns).alias("row"), "text"), quality.learn(docs, labels))
    return scored.where("predicted = 1").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; ``n_chars`` follows the text.

    No row goes: a text that is all repeated becomes empty, and a null one stays null.
    """
    cleaned = lines.remove_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id; a null comes last.

    Rows are told apart by their place in the files of ``docs``, as a doc_id can be missing or repeated.
    """
    placed = docs.select(F.struct(*docs.columns).alias("row"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("place"))
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "file", "place")
    groups = simhash.near_duplicates(placed.select(key.alias("doc_id"), "row.text"))
    first = groups.select("component_id.file", "component_id.place").distinct()
    return placed.join(first, ["file", "place"], "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in training sequences; a null or empty text has its end token only."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; each result lies in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
