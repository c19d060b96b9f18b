"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into three segments.  Two errors leave at least one segment intact, and
the Golay keys of another segment (see :mod:`funnelspark.llm.golay`) tolerate both errors.  So two
linked fingerprints share a key made of one intact segment and one codeword number, and only
fingerprints with a common key are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from funnelspark.llm.components import connected_components
from funnelspark.llm.golay import nearby
from funnelspark.session import checkpoint_dir

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
MAX_DISTANCE = 2  # what the segments and the Golay keys are made for
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, size: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: bit i is set if it is set in over half of their hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else iter([b" ".join(words)])
    total, ones = 0, np.zeros(64, np.int64)
    count = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    while total < count:
        part = min(SHINGLES_AT_ONCE, count - total)
        hashes = np.fromiter((digest(next(shingles), seed) for _ in range(part)), "<u8", part)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += part
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def golay_keys(prints: pd.Series) -> pd.Series:
    """The keys of each fingerprint: segment i as it is, with codewords near segment i + 1."""
    values = prints.to_numpy(np.int64).view(np.uint64)
    parts = [(values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [(i << 34 | parts[i] << 12)[:, None] | nearby(parts[(i + 1) % 3]) for i in range(3)]
    return pd.Series(list(np.hstack(keys)))


def links(prints: DataFrame, crowd: int = 64) -> DataFrame:
    """Pairs ``u``, ``v`` that connect all fingerprints (distinct ``print``) within two bits of each other.

    Up to ``crowd`` fingerprints with one key are compared in pairs.  Where more share a key, each of
    them is listed under the 65 values within one bit of it instead: two fingerprints are within two
    bits exactly if they meet under such a value.  That takes linear work in any group.
    """
    keys = pandas_udf(golay_keys, "array<long>")
    keyed = prints.select("print", F.explode(F.array_distinct(keys("print"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")
    pairs = (shared.where(F.col("n") <= crowd).groupBy("key").agg(F.sort_array(F.collect_list("print")).alias("p"))
             .select(F.explode(F.expr(f"""
                 flatten(transform(p, x -> transform(
                     filter(p, y -> y > x AND bit_count(x ^ y) <= {MAX_DISTANCE}), y -> struct(x AS u, y AS v))))
                 """)).alias("pair")).select("pair.*"))
    around = F.expr("concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)))")
    met = (shared.where(F.col("n") > crowd).select("print").distinct().select("print", F.explode(around).alias("center"))
           .groupBy("center").agg(F.collect_list("print").alias("p")).where(F.size("p") > 1))
    return pairs.union(met.select(F.explode("p").alias("u"), F.array_min("p").alias("v")).where("u > v"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest doc_id that links reach, the row's own included.  A text without words, a null one too,
    has fingerprint zero and is linked like any other.  Rows that repeat a doc_id are kept.
    """

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = [fingerprint(t or "", shingle_words) for t in texts]
        return pd.Series(np.array(prints, np.uint64).view(np.int64))

    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", simhash(F.col(text)).alias("print")).checkpoint()
    first = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(links(first.select("print"))).withColumnRenamed("node", "print")
    named = first.join(parts, "print")
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    joined = named.join(ids, "component").select("print", "component_id")
    every = first.join(joined, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(every, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
