"""Language identification, line quality and sampled pieces on small made-up texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelspark.llm import language, pieces, quality

WORDS = {"aa": "kala tuli vesi maa puu kivi".split(), "bb": "strong thrift plank sprint crust".split()}


def sentences(lang, seed, n=40):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, sentences(lang, i), lang, "clash") for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    rows += [(90, None, "aa", ""), (91, "", None, ""), (92, "12 34 --", "bb", ""), (92, "12 34 --", "bb", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_language_of_unseen_texts(texts):
    prototypes = language.learn_prototypes(texts.where("doc_id < 20 OR doc_id >= 90"))
    found = language.identify(texts, prototypes)
    assert found.columns == ["doc_id", "text", "lang", "score", "lang_pred"]
    rows = found.collect()
    assert len(rows) == 44
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in rows if r.doc_id < 90)
    assert {(r.lang_pred, r.score) for r in rows if r.doc_id >= 90} == {("und", 0.0)}


def test_language_without_training_rows(texts):
    assert language.learn_prototypes(texts.limit(0)) == {}
    assert {r.lang_pred for r in language.identify(texts, {}).collect()} == {"und"}
    assert language.identify(texts.limit(0), {}).count() == 0


def test_quality_of_unseen_texts(spark):
    good = [sentences("aa", i).capitalize() + ".\n" + sentences("bb", i) for i in range(60)]
    bad = [t.upper().replace(" ", "## ") for t in good]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + bad)], "doc_id long, text string, predicted string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")).where("doc_id % 60 < 30")
    scored = quality.score_quality(docs, quality.learn(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id < 60) for r in scored)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (4, "a b " * 50_000), (4, "x")], "doc_id long, text string")
    untrained = quality.learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}
    model = quality.fit(["good text here.", "BAD## TEXT##"] * 3, np.array([1, 0] * 3))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())


def test_long_documents_teach_and_are_read_in_blocks(spark, monkeypatch):
    # made-up junk and prose, each text longer than what is learned from one
    texts = [("Buy NOW!!! $$$ 100% >>>\n" * 400, "The river runs past the old mill.\n" * 300)[i % 2] for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn(docs, labels, row_chars=500)).collect()
    assert [r.predicted for r in sorted(scored)] == [i % 2 for i in range(40)]

    whole = quality.line_features([*texts[:3], "", "one line " * 99])
    monkeypatch.setattr(quality, "SLICE_BYTES", 1000)
    for a, b in zip(whole, quality.line_features([*texts[:3], "", "one line " * 99]), strict=True):
        assert a.shape == b.shape and np.abs(a - b).max() < 0.05


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    odds, pair, counts = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([3, 4])
    forth, back = quality.chain_odds(odds, counts, pair)
    for begin, n in ((0, 3), (3, 4)):
        labels = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T
        weight = np.exp(labels @ odds[begin : begin + n] + pair[labels[:, :-1], labels[:, 1:]].sum(axis=1))
        expected = weight @ labels / weight.sum()
        got = 1 / (1 + np.exp(-(odds + forth + back)[begin : begin + n]))
        assert np.allclose(got, expected)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_decode_to_the_text(spark, model):
    texts = ["", " ", "  two  blanks ", "line\n\n\tÜñ 漢字😀", "the sign ▁ itself ▁▁", "\x00", "long" * 5000, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    rows = pieces.encode(docs, model).withColumn("back", pieces.decode(F.col("piece_ids"), model)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == texts
    assert rows[-1].piece_ids is None and all(r.lossless for r in rows)
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_segmentations_follow_the_key(spark, model):
    docs = spark.createDataFrame([(k, "several different segmentations exist") for k in [1, 1, None, *range(2, 40)]], "key long, text string")

    def found(rows):
        return {tuple(r.piece_ids) for r in pieces.encode(rows, model, key="key", sharpness=0.3).collect()}

    assert found(docs.where("key = 1")) == found(docs.repartition(7).where("key = 1"))
    assert len(found(docs.where("key = 1"))) == 1
    assert len(found(docs)) > 10


def test_sampled_shares_equal_the_lattice(model):
    lattice = pieces.load_lattice(model, 0.5)
    weight = {p: w for p, w in zip(lattice.ids, lattice.weights, strict=True)}
    drawn = pieces.encode_texts(lattice, ["the"] * 20_000, np.arange(20_000).astype(np.uint64))
    ways, counts = np.unique([" ".join(map(str, d)) for d in drawn], return_counts=True)
    expected = np.exp([sum(weight[int(i)] for i in way.split()) for way in ways])
    assert len(ways) > 3
    assert np.abs(counts / 20_000 - expected / expected.sum()).max() < 0.02


def test_no_vocabulary_piece_crosses_a_cut_between_words():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice, texts = pieces.load_lattice(model, 1.0), pieces.piece_bytes(model)
    usable = {i for i, t in enumerate(texts) if t and i not in lattice.byte_ids}
    assert set(lattice.ids.tolist()) == usable
    long = ["x_{i}" * 3, "m\u00b2.", "q" * 3000, "_" * 3000]
    for text, ids in zip(long, pieces.encode_texts(lattice, long, np.arange(4).astype(np.uint64)), strict=True):
        assert pieces.decode_row(ids.tolist(), texts) == text
    assert len(pieces.WORD.findall(pieces.BLANK + long[2])) == 1
