"""Document quality from a linear-chain conditional random field over lines.

Each line is good (1) or bad (0).  A line's features describe its own characters and those of the
lines around it; two neighbouring labels have a joint weight.  The forward-backward algorithm gives
each line's probability of being good, and a document's score is their mean weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from funnelspark.llm.batches import bounded_sample, spans

SLICE_CHARS = 1 << 20
SLICE_BYTES = 4 << 20
#: Character classes: small letters (with all non-ASCII ones), capitals, digits, blanks, marks of
#: ordinary prose, all other symbols.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", ".,;:'\"?-()", "")


def _class_table() -> np.ndarray:
    table = np.full(256, 5, np.uint8)
    table[128:] = 0
    for number, members in enumerate(CLASSES):
        table[list(members.encode())] = number
    return table


CLASS_OF = _class_table()
WORD_CODES = np.random.default_rng(5).integers(1, 1 << 40, 256)


@dataclass(frozen=True)
class LineModel:
    """``unary`` weighs a line's features for label 1; ``pair[i, j]`` weighs label i before label j."""

    mean: np.ndarray
    scale: np.ndarray
    unary: np.ndarray
    pair: np.ndarray


def line_counts(data: np.ndarray) -> np.ndarray:
    """For each line of ``data``: bytes by class, words, words that repeat the one before, and all bytes."""
    breaks = np.flatnonzero(data == 10)
    if not len(breaks) or breaks[-1] < len(data) - 1:
        breaks = np.append(breaks, len(data) - 1)
    starts = np.append(0, breaks[:-1] + 1)
    size = breaks - starts + 1
    kinds = CLASS_OF[data]
    by_class = np.stack([np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(6)], axis=1)

    blank = kinds == 3
    first = np.flatnonzero(~blank & np.append(True, blank[:-1]))  # where words begin
    if len(first):
        place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.append([0, *first], len(data))))
        codes = np.add.reduceat(np.where(blank, 0, WORD_CODES[data] * (place + 1)), first)
        line = np.searchsorted(breaks, first)
        again = np.append(False, (codes[1:] == codes[:-1]) & (line[1:] == line[:-1]))
        words, repeats = (np.bincount(line, w, len(size)) for w in (None, again))
    else:
        words = repeats = np.zeros(len(size))
    return np.column_stack([by_class, words, repeats, size])


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (lines x features), byte length and number of lines by text.

    Bytes are counted in blocks, so that a long text needs little more memory than its lines; a word
    that two blocks share counts twice.
    """
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    blocks = []
    for i in range(0, len(data), SLICE_BYTES):
        block = line_counts(data[i : i + SLICE_BYTES])
        if i and data[i - 1] != 10:  # goes on with the line before
            blocks[-1][-1] += block[0]
            block = block[1:]
        if len(block):
            blocks.append(block)
    found = np.concatenate(blocks)
    by_class, words, repeats, size = found[:, :6], found[:, 6], found[:, 7], found[:, 8]  # with the line break, so no line is empty
    counts = np.array([t.count("\n") + 1 for t in texts])
    letters = by_class[:, 0] + by_class[:, 1]
    own = np.column_stack([
        by_class / size[:, None], by_class[:, 1] / (letters + 1), repeats / (words + 1),
        np.minimum(letters / (words + 1), 20) / 20, np.log(size)])

    begins = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[begins] = own[begins]  # the first and last line of a text are their own neighbours
    after[begins + counts - 1] = own[begins + counts - 1]
    return np.hstack([own, before, after]), size, counts


def _pass(odds: np.ndarray, nth: list[np.ndarray], pair: np.ndarray) -> np.ndarray:
    """Log odds that reach each line from the lines before it in the order of ``nth``."""
    reached = np.zeros(len(odds))
    for last, here in zip(nth, nth[1:], strict=False):
        a = reached[last[: len(here)]] + odds[last[: len(here)]]
        reached[here] = np.logaddexp(pair[0, 1], pair[1, 1] + a) - np.logaddexp(pair[0, 0], pair[1, 0] + a)
    return reached


def chain_odds(odds: np.ndarray, counts: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every line (without its own) for texts of ``counts`` lines."""
    order = np.argsort(-counts, kind="stable")  # texts that still have an n-th line come first
    begins, counts = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    forth = [begins[:n] + i for i, n in enumerate(alive)]
    back = [(begins + counts - 1)[:n] - i for i, n in enumerate(alive)]
    return _pass(odds, forth, pair), _pass(odds, back, pair.T)


def fit(texts: list[str], labels: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximize the likelihood of line labels, each line having its document's label, with Adam.

    With no texts, or with one label only, the model scores everything alike.
    """
    if not texts:
        return LineModel(np.zeros(1), np.ones(1), np.zeros(1), np.zeros((2, 2)))
    raw, _, counts = line_features(texts)
    mean, scale = raw.mean(axis=0), raw.std(axis=0) + 1e-6
    x = np.column_stack([(raw - mean) / scale, np.ones(len(raw))])
    y = np.repeat(labels, counts).astype(float)
    weight = np.repeat(1 / counts, counts)  # a document counts once, however many lines it has
    begins = np.cumsum(counts) - counts
    inner = np.setdiff1d(np.arange(len(x)), begins)  # lines that have a line before them
    theta = np.zeros(x.shape[1] + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        pair, odds = theta[-4:].reshape(2, 2), x @ theta[:-4]
        forth, back = chain_odds(odds, counts, pair)
        p = 1 / (1 + np.exp(-np.clip(odds + forth + back, -500, 500)))
        left, right = (odds + forth)[inner - 1], (odds + back)[inner]
        joint = np.stack([np.zeros(len(inner)), right, left, left + right]) + pair.reshape(4, 1)
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        seen = np.zeros_like(joint)
        seen[(2 * y[inner - 1] + y[inner]).astype(int), np.arange(len(inner))] = 1
        slope = np.append((weight * (y - p)) @ x, (seen - joint) @ weight[inner]) / len(texts) - decay * theta
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LineModel(mean, scale, theta[:-4], theta[-4:].reshape(2, 2))


def score_texts(texts: list[str], model: LineModel) -> np.ndarray:
    """The length-weighted mean of the lines' probabilities of being good, for each text."""
    raw, size, counts = line_features(texts)
    if len(model.unary) == 1:
        odds = np.zeros(len(raw))
    else:
        odds = (raw - model.mean) / model.scale @ model.unary[:-1] + model.unary[-1]
    forth, back = chain_odds(odds, counts, model.pair)
    p = 1 / (1 + np.exp(-np.clip(odds + forth + back, -500, 500)))
    begins = np.cumsum(counts) - counts
    return np.add.reduceat(p * size, begins) / np.add.reduceat(size, begins)


def learn(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500, row_chars: int = 5000) -> LineModel:
    """Fit the model on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored).  Of each label at
    most ``rows_per_label`` rows are used, picked by a hash of doc_id.  From a text of more than
    ``row_chars`` characters the whole lines within so many characters are taken, at a place that the
    hash picks too.  Both bounds keep the sample the same size for any corpus.
    """
    known = labels.select("doc_id", "quality").dropna()
    chosen = [bounded_sample(known.where(F.col("quality") == label), "doc_id", rows_per_label) for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    text = F.coalesce("text", F.lit(""))
    start = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.length(text) - row_chars + 1)
    lines = F.split(F.substr(text, start + 1, F.lit(row_chars)), "\n")
    inner = F.when(F.size(lines) > 2, F.slice(lines, F.lit(2), F.size(lines) - 2)).otherwise(lines)
    sample = sample.withColumn("text", F.when(F.length(text) <= row_chars, text).otherwise(F.array_join(inner, "\n")))
    rows = sample.orderBy("doc_id", "quality", "text").limit(2 * rows_per_label).collect()
    return fit([r.text for r in rows], np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: LineModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (score >= threshold) added or replaced.

    A null text counts as an empty one, which is scored as a single empty line.
    """

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("")
        parts = [score_texts(list(texts.iloc[i:j]), model) for i, j in spans(texts.str.len() + 1, SLICE_CHARS)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return (docs.withColumn("score", scored(F.col(text)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
