"""The operators over a folder of landed tables, with production settings."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm import (
    chat, codes, counts, exact, language, lines, packing, pieces, quality, simhash, urls, vectors, whitening,
)
from funnelspark.llm.batches import held_out
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import read_table

URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document's sampled SentencePiece ids, and whether decoding them gives back its text."""
    docs = read_table(spark, root, "documents")
    coded = pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.withColumn("n_pieces", F.size("piece_ids"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score; a fixed quarter of the documents is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.learn(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, root, "documents")
    packed = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches for every fiftieth vector among all others."""
    return vectors.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by the language model."""
    judged = urls.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "likeness")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language; a fixed quarter of the documents is held out from learning."""
    docs = read_table(spark, root, "documents")
    prototypes = language.learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read the strings back: digests of all turns and of the trained text.

    With them a data team can check formatted chats against their source without keeping both.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = turns_hash = loss_hash = None

        def ended() -> dict:
            return row | {"turns_sha256": turns_hash.hexdigest(), "loss_sha256": loss_hash.hexdigest()}

        for batch in batches:
            done = []
            for conv, part, text, loss in zip(*(batch[c] for c in batch), strict=True):
                if part == 0:
                    if row:
                        done.append(ended())
                    row = {"conv_id": None if pd.isna(conv) else int(conv), "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                found = chat.read_back(text)
                turns_hash.update("".join(f"{role}\n{body}\n" for role, body in found).encode())
                trained = [chat.unescape(text[s["start"] : s["start"] + s["length"]]) for s in loss]
                loss_hash.update("".join(trained).encode())
                row["n_turns"] += len(found)
                row["loss_chars"] += sum(map(len, trained))
                row["formatted_chars"] += len(text)
            if done:
                yield pd.DataFrame(done)[order]
        if row:
            yield pd.DataFrame([ended()])[order]

    order = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return chat.format_chats(turns).mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay when equal texts are entered into a new digest index."""
    name = f"text_digests_{uuid.uuid4().hex}"
    index = exact.DigestIndex(spark, name, f"{checkpoint_dir(spark).rstrip('/')}/{name}")
    return index.add(read_table(spark, root, "documents"))


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that other documents have before them."""
    return lines.remove_repeated_passages(read_table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's four-byte code with its error, and the error of all embeddings with the same label."""
    checkpoint_dir(spark)
    coded, codebooks = codes.compress(read_table(spark, root, "embeddings"))
    coded = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codes.digest(codebooks)).alias("codebooks_sha256")))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    counted = counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the four directions of greatest spread, with figures to check the fit by.

    ``deviation`` is the squared distance from the mean times n * n, exact; null where a long can't hold it.
    """
    white, model = whitening.whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    model = model or whitening.Whitening(0, np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)
    mean = F.lit(model.sums.tolist()).cast("array<long>")
    own = F.aggregate("x", F.lit(0).cast("long"), lambda t, a: t + a * a)
    shared = F.aggregate(F.zip_with("x", mean, lambda a, s: a * s), F.lit(0).cast("long"), lambda t, a: t + a)
    n, own, shared = (c.cast("decimal(38,0)") for c in (F.lit(model.n), own, shared))
    deviation = n * n * own - F.lit(2) * n * shared + F.lit(sum(s * s for s in model.sums.tolist())).cast("decimal(38,0)")
    explained = F.lit((model.variances / model.total).tolist()).cast("array<double>")
    return (white.withColumn("deviation", deviation.try_cast("long"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
