"""Stages of the corpus pipeline on small tables."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string, place string, row string"


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    one, two, three = ("".join(f"{w}{i} " for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(None, one), (None, one), (4, two), (4, two), (4, three), (7, three), (None, two), (9, one)]
    docs = spark.createDataFrame([(i, t, "f", "p") for i, t in rows], "doc_id long, text string, file string, place string")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, 9), (two, 4), (three, 4)])


@pytest.fixture(scope="module")
def corpus(spark, data_dir, tmp_path_factory):
    """The smallest documents with odd rows among them and columns whose names stages use themselves."""
    root = tmp_path_factory.mktemp("corpus")
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("*", "'f' AS file", "'p' AS place", "'r' AS row")
    odd = [(None, None, None, None, None, "f", "p", "r"), (-5, "", None, "x", 0, "f", "p", "r"), (-6, "12 34", "xx", None, 5, "f", "p", "r")]
    given.unionByName(spark.createDataFrame(odd, SCHEMA)).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_each_stage_works_on_what_the_last_one_kept(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name.replace(" ", "-")))
        after = spark.read.parquet(str(tmp_path / name.replace(" ", "-")))
        assert after.columns == docs.columns
        rows = after.collect()
        kept.append({r.doc_id for r in rows})
        assert kept[-1] <= kept[-2] and len(rows) == len(kept[-1])
        docs = after
    language, quality, passages, near = kept[1:]
    assert language == kept[0] - {None, -5, -6}
    judged = [i for i in language if i in labels]
    assert sum((i in quality) == labels[i] for i in judged) > 0.95 * len(judged)
    assert passages == quality and near
    assert all(r.n_chars == len(r.text) <= len(texts[r.doc_id]) for r in docs.collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == near


def test_stages_take_an_empty_table(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    os.symlink(f"{corpus}/labels.parquet", tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
