"""Token counts against the tokenizers' own libraries."""

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from funnelspark.llm import counts
from funnelspark.llm.batches import word_parts

TEXTS = [None, "", " ", "one", "It's <|endoftext|> here\n\n  x", "Ünï çode 漢字 😀　x\x1c y\x85z ", " a  b c' s 's " * 400, "z" * 5000, " " * 2_000_000,
         "w" + " " * 2_000_000 + "w", "same", "same"]


def expected(name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=file)
        return file, [len(model.encode(t or "")) for t in TEXTS]
    tokenizer = Tokenizer.from_file(file)
    return file, [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("batch_bytes", [50, 1 << 20])
def test_counts_equal_the_library(spark, name, batch_bytes):
    file, tokens = expected(name)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", "x")], "doc_id long, text string, n_tokens string")
    rows = counts.count_tokens(docs.repartition(3), file, batch_bytes).collect()
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows}
    assert len(rows) == len(TEXTS) + 1 and found.pop(None) == (3, tokens[3])
    assert found == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, tokens, strict=True))}
    assert counts.count_tokens(docs.limit(0), file).count() == 0


def test_parts_end_between_words():
    text = "ab  cd\n ef gh " * 50
    parts = list(word_parts(text, 20))
    assert "".join(parts) == text and len(parts) > 20
    assert all(p[0] == " " and p[1] != " " and not q[-1].isspace() for q, p in zip(parts, parts[1:]))
