"""SimHash groups, digest index, repeated passages and the packing of what is left."""

import hashlib
import os
import re
import uuid

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from funnelspark.llm import exact, golay, lines, packing, simhash
from funnelspark.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    least = {n: n for n in nodes}
    while True:
        new = {n: min([least[n], *(least[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == least:
            return least
        least = new


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    other = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    assert (golay.nearby(words)[:, :, None] == golay.nearby(other)[:, None, :]).any(axis=(1, 2)).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (8, 7), (200, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("crowd", [1, 64])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    rng = np.random.default_rng(2)
    prints = {0, -1, *map(int, rng.integers(-(2**63), 2**63, 30))}
    for p in list(prints)[:12]:  # dense clouds around some of them
        prints |= {p ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 4), replace=False)) for _ in range(15)}
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"), crowd)
    found = {p: p for p in prints} | {r.node: r.component for r in connected_components(edges).collect()}
    assert found == slow_components(prints, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["Ab", "cd", "éF", "gh", "I"], 60)) for _ in range(12)]
    texts += [t + " end" for t in texts[:6]] + [texts[0]] * 3 + [None, "", " \t", "one", "ONE", "two words", "a b c"]
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    slow = {i + 5: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == slow
    parts = slow_components(slow, lambda a, b: (slow[a] ^ slow[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == parts
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_digest_index_over_two_batches(spark, tmp_path):
    index = exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", str(tmp_path / "index"), buckets=4)
    rows = [(5, "a  b", 1), (3, "a\tb", 2), (9, None, 3), (8, "", 4), (7, "c", 5), (7, "c", 5), (None, "c", 6), (2, "é\u00a0", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    first = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in index.add(docs).collect())
    assert first == [(0, 7, 3, False), (2, 2, 1, True), (3, 3, 2, True), (5, 3, 2, False), (7, 7, 3, False), (7, 7, 3, True),
                     (8, 8, 2, True), (9, 8, 2, False)]
    again = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in index.add(docs).collect())
    assert again == first
    later = index.add(spark.createDataFrame([(1, "a b"), (4, "new")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(1, 3, False), (4, 4, True)}
    assert {r.text_sha256 for r in later} == {hashlib.sha256(t).hexdigest() for t in (b"a b", b"new")}
    assert index.add(docs.limit(0)).count() == 0


def test_shared_passage_stays_in_one_document(spark):
    rng = np.random.default_rng(6)

    def prose(n):
        return [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "elit"], 9)) + ". " for _ in range(n)]

    passage = prose(12)
    texts = {i: "".join(prose(5) + passage + prose(5)) for i in range(1, 9)} | {20: "".join(prose(20)), 21: "", 22: "Short. Short. "}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(30, None, "x", 0), (20, texts[20], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, removed_chars int")
    found = lines.remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "lines", "removed_chars"]
    out = found.collect()
    assert len(out) == len(rows)
    for r in out:
        before = texts.get(r.doc_id)
        if not 2 <= r.doc_id <= 8:
            assert r.text == before
        else:
            kept, whole = len(r.text), len(before)
            assert whole - len("".join(passage)) <= kept < whole - len("".join(passage)) / 3
            assert r.removed_chars == whole - kept and before.startswith(r.text[:100]) and before.endswith(r.text[-100:])


@pytest.mark.parametrize("count", [3, 4, 5, 6, 7])
def test_short_passages_go_whole(spark, count):
    rng = np.random.default_rng(count)

    def prose(n, words):
        return "".join(" ".join(rng.choice([f"w{i}" for i in range(500)], w)) + ". " for w in np.diff(np.linspace(0, words, n + 1).astype(int)))

    rows = []
    for k in range(20):
        passage = prose(count, 50 + k % 11)
        rows += [(3 * k + i, prose(4, 40), passage, prose(4, 40)) for i in range(3)]
    docs = spark.createDataFrame([(i, a + p + b) for i, a, p, b in rows], "doc_id long, text string")
    out = {r.doc_id: r.text for r in lines.remove_repeated_passages(docs).collect()}
    assert out == {i: a + (p if i % 3 == 0 else "") + b for i, a, p, b in rows}


def test_lines_go_where_a_long_enough_run_stands_before(spark):
    rng = np.random.default_rng(8)
    texts = [[f"{w * int(n)}\n" for w, n in zip(rng.choice(list("abcdefghijklmnopqrst"), 40), rng.integers(1, 4, 40) ** 2, strict=True)] for _ in range(12)]
    for _ in range(60):  # passages of three lines and more from one text in another
        a, b, n = rng.choice(12, 2, replace=False).tolist() + [int(rng.integers(3, 12))]
        i, j = rng.integers(0, 41 - n, 2)
        texts[b][j : j + n] = texts[a][i : i + n]
    first = {}  # of every two neighbouring lines
    for i, text in enumerate(texts):
        for a in range(39):
            first.setdefault((text[a], text[a + 1]), (i, a))
    must, may, seen = {}, {}, {}
    for i, text in enumerate(texts):
        for a in range(40):
            for b in range(a + 2, 41):
                if len("".join(text[a:b])) < 20:
                    continue
                before = seen.setdefault("".join(text[a:b]), (i, a))
                if before[0] < i or before[1] + b - a <= a:
                    may.setdefault(i, set()).update(range(a, b))
                places = {(j, a + k - m) for k in range(b - a - 1) for j, m in [first[text[a + k], text[a + k + 1]]]}
                if b - a > 2 and len(places) == 1 and (i, 0) not in places and (i, 1) not in places:
                    must.setdefault(i, set()).update(range(a, b))
    docs = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in lines.remove_repeated_passages(docs, min_chars=20).collect()}
    assert sum(map(len, must.values())) > 100
    for i, text in enumerate(texts):
        kept = out[i].splitlines(keepends=True)

        def fits(gone):
            """Whether ``kept`` is the text without lines that must go, and perhaps others that may."""
            reachable = {0}
            for n, line in enumerate(text):
                step = {k + 1 for k in reachable if k < len(kept) and kept[k] == line} if n not in must.get(i, ()) else set()
                reachable = step | (reachable if n in gone else set())
            return len(kept) in reachable

        assert fits(may.get(i, set()))


@pytest.mark.parametrize("capacity, unused", [(128, 0.05), (2048, 0.015), (1000, 0.015)])
def test_documents_are_cut_little(capacity, unused):
    sizes = np.arange(1, 3 * capacity)
    row, start, length = packing.cut(sizes, capacity, 32)
    assert (np.bincount(row, length) == sizes).all()
    order = np.lexsort((start, row))
    assert (start[order] == (np.cumsum(length[order]) - length[order]) - (np.cumsum(sizes) - sizes)[row[order]]).all()
    pieces = np.bincount(row)
    assert pieces[:capacity].max() <= 3 and pieces[:capacity].mean() < 2.1 and (pieces - sizes // capacity).max() <= 4
    assert (length >= np.minimum(32, sizes[row])).all()
    place = capacity // (capacity // length)
    assert (place - length).sum() < unused * length.sum()


def test_packing_places_every_token_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "word " * 700, "a <|endoftext|> b", "Ünï çode 漢字 😀\n\n  x" * 9, "same", "same", "z" * 30_000, " " * 1_200_000]
    texts += ["x " * n for n in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "null id", "x")], "doc_id long, text string, start string")
    rows = packing.pack(docs.repartition(3), file, capacity=128).collect()
    tokenizer, seen = Tokenizer.from_file(file), {}
    for r in rows:
        assert len(r.tokens) == 4 * r.length
        seen.setdefault(r.doc_id, {})[r.start] = r.tokens
    for i, text in [*enumerate(texts), (None, "null id")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(seen[i][s] for s in sorted(seen[i])) == np.array(ids, "<u4").tobytes()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == list(np.cumsum([0, *(n for _, n in parts[:-1])]))
        assert sum(n for _, n in parts) <= 128
    assert sum(r.length for r in rows) > 0.97 * 128 * len(sequences)
    assert packing.pack(docs.limit(0), file).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, file, capacity=100)
