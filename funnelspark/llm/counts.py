"""Token counts of whole texts, for length statistics and for filters by length.

Texts are encoded in batches of about equal bytes and only the numbers of ids leave the tasks.  A long
text is cut where no token can reach across, so no single text decides how much memory a task needs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelspark.llm.batches import spans, word_parts
from funnelspark.llm.packing import token_ids

BATCH_BYTES = 1 << 20
COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@cache
def counter(vocabulary: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """Counts the tokens of each text for a vocabulary file; and whether texts may be cut between words."""
    if vocabulary.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    split = spec["pre_tokenizer"] or {}
    special = spec["added_tokens"]
    if spec["normalizer"] or split | plain != split or any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in special):
        return count, False
    return lambda texts: [len(token_ids(vocabulary, t)) for t in texts], True


def count_tokens(docs: DataFrame, vocabulary: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole ``text``.

    ``vocabulary`` is the path of a ``tokenizer.json`` or of a SentencePiece ``.model`` that every
    executor can read.  Counts are those of its own library without begin, end or padding tokens;
    special strings inside a text count as that library takes them.  A null text counts as empty and
    has no tokens.  Each row, repeated or without a doc_id, gets a row.  Texts are cut only for
    byte-level vocabularies; a word of any length stays whole.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, may_cut = counter(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            tokens = []
            for i, j in spans(sizes.tolist(), batch_bytes):
                own = texts.slice(i, j - i).to_pylist()
                if may_cut and j == i + 1:
                    tokens.append(sum(count([part])[0] for part in word_parts(own[0], batch_bytes)))
                else:
                    tokens += count(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens, pa.int64())], schema=COUNTS)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lengths, "doc_id long, n_bytes long, n_tokens long")
