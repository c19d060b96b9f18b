"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three neighbouring letters are bound into one
vector: the letters' vectors are rotated by their place and multiplied.  A text's profile is the sum
(the bundle) of its letter triples; a language's prototype is the sum of the normalized profiles of
its training texts.  A text gets the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from funnelspark.llm.batches import spans

DIMENSIONS = 1024
SYMBOLS = 64  # 0 stands for any run of characters that are no letters
UNDETERMINED = "und"
SLICE_CHARS = 1 << 20
ROW_CHARS = 2048  # what a row counts at least, which bounds the rows of a slice


@cache
def letter_symbols() -> np.ndarray:
    """Code point to symbol: a-z get one each, other letters share the rest, all else is 0."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    points = np.arange(0x110000, dtype=np.int64)
    symbols = np.where(table, 27 + points * 7919 % (SYMBOLS - 27), 0)
    symbols[97:123] = np.arange(1, 27)
    return symbols.astype(np.uint8)


@cache
def letter_vectors() -> np.ndarray:
    """For each place in a triple, the symbols' vectors rotated by that place."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in range(3)])


def profiles(texts: list[str], groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The summed, length-normalized profile of each group of texts, and whether a text has letters."""
    points = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    symbols = [np.append(letter_symbols()[p], 0).astype(np.int32) for p in points]
    sizes = np.array([len(s) for s in symbols])
    s, owner = np.concatenate(symbols), np.repeat(np.arange(len(texts)), sizes)
    kept = (s > 0) | (np.append(1, s[:-1]) > 0)  # a run of other characters counts once
    s, owner = s[kept], owner[kept]
    lettered = np.bincount(owner, s > 0, minlength=len(texts)) > 0
    s = np.concatenate(([0], s, [0]))
    triples = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]  # one around each symbol
    present = np.bincount(triples, minlength=SYMBOLS**3) > 0
    known, place = np.flatnonzero(present), np.cumsum(present) - 1
    first, second, third = letter_vectors()
    bound = first[known // SYMBOLS**2] * second[known // SYMBOLS % SYMBOLS] * third[known % SYMBOLS]
    share = 1.0 / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    weights = np.bincount(groups[owner] * len(known) + place[triples], share[owner], n_groups * len(known))
    return weights.reshape(n_groups, -1).astype(np.float32) @ bound.astype(np.float32), lettered


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype for each language in ``docs``, learned from every row with a text and a language.

    Tasks send back one sum for each language they met; only one vector for each language reaches
    the Spark driver.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for i, j in spans(batch["text"].str.len() + ROW_CHARS, SLICE_CHARS):
                codes, names = pd.factorize(batch["lang"].iloc[i:j])
                found, _ = profiles(list(batch["text"].iloc[i:j]), codes, len(names))
                for name, vector in zip(names, found, strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": list(sums.values())})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (rows.mapInPandas(partial, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("profile")))
    return {r.lang: np.array([x.value for x in r.profile]) for r in sums.orderBy("lang").collect()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the cosine, 0 to 1) added or replaced.

    A text that is null, empty or without letters, and every text when there are no prototypes, gets
    ``und`` with score 0.  Of equally near languages the first by name is taken.
    """
    names = np.array([*sorted(prototypes), UNDETERMINED], object)
    matrix = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-12) for n in names[:-1]])
    matrix = matrix.reshape(-1, DIMENSIONS).astype(np.float32)

    @pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for i, j in spans(texts.str.len() + ROW_CHARS, SLICE_CHARS) if len(matrix) else ():
            found, lettered = profiles(list(texts.iloc[i:j]), np.arange(j - i), j - i)
            cosine = found @ matrix.T / np.maximum(np.linalg.norm(found, axis=1), 1e-12)[:, None]
            best[i:j] = np.where(lettered, cosine.argmax(axis=1), len(names) - 1)
            score[i:j] = np.where(lettered, cosine.max(axis=1).clip(0, 1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    return (docs.withColumn("_nearest", nearest(F.col(text)))
            .withColumns({"lang_pred": F.col("_nearest.lang_pred"), "score": F.col("_nearest.score")})
            .drop("_nearest"))
