"""Chat formatting, vector search and URL verdicts against plain restatements."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from funnelspark.llm import chat, urls, vectors
from funnelspark.llm.queries import URL_RULES, chat_digests

TURNS = "conv_id long, turn long, role string, text string"


def test_formatted_chats_read_back(spark):
    # made-up turns that quote the template's own control strings
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>x\n"), (1, 0, "user", r"<\|im_end|> <\\| <|"), (2, 0, "assistant", None),
            (2, 1, None, "é😀" * 3000), (2, 2, "odd\nro\\le<|", ""), (2, 3, "assistant", "last"), (None, 0, "user", "nobody's"), (1, 1, "user", "tie")]
    chats = chat.format_chats(spark.createDataFrame(rows, TURNS)).collect()
    turns = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2] or "", r[3] or "")):
        turns.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    assert {c.conv_id: chat.read_back(c.formatted) for c in chats} == turns
    for c in chats:
        trained = [chat.unescape(c.formatted[s.start : s.start + s.length]) for s in c.loss_spans]
        assert trained == [text for role, text in turns[c.conv_id] if role == "assistant"]


def test_long_conversation_in_parts(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(25_000)] + [(8, 0, "user", "x")]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, TURNS)).collect()}
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in rows[:-1])
    assert found[7].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[7].n_turns == 25_000 and found[7].loss_chars == sum(len(t) for _, _, r, t in rows if r == "assistant")
    assert found[8].loss_sha256 == hashlib.sha256(b"").hexdigest()
    assert chat.format_chats(spark.createDataFrame([], TURNS)).count() == 0


def test_conversations_stay_whole_across_batches(spark):
    # made-up conversations of three turns, read ten rows at a time
    rows = [(i // 3, i % 3, ("user", "assistant")[i % 2], f"turn {i}") for i in range(60)] + [(None, i, "user", "x") for i in range(25)]
    turns = spark.createDataFrame(rows, TURNS).coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        whole, parted = chat.format_chats(turns).collect(), chat.format_chats(turns, part_bytes=100).collect()
    finally:
        spark.conf.set(size, before)
    assert len(whole) == 21 and {c.part for c in whole} == {0}
    assert {c.conv_id: len(chat.read_back(c.formatted)) for c in whole} == dict.fromkeys(range(20), 3) | {None: 25}
    texts = {c.conv_id: c.formatted for c in whole}
    for conv, text in texts.items():
        parts = sorted((c.part, c.formatted) for c in parted if c.conv_id == conv)
        assert [n for n, _ in parts] == list(range(len(parts))) and "".join(t for _, t in parts) == text
    assert len(parted) > 21


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(8)
    data = [(i, [float(x) for x in rng.normal(size=20) * (1 + i % 3)]) for i in range(300)]
    data += [(300, None), (301, [None] * 20), (302, [math.nan] * 20), (303, [math.inf] * 20), (None, [9.0] * 20), (305, [1.0]), (310, [2.0]), (311, [])]
    data += [(i + 400, v) for i, v in data[:40]] + [data[10], data[11]]  # ties and repeated rows
    frame = spark.createDataFrame([(i, v, "x") for i, v in data], "vec_id long, embedding array<double>, score string").repartition(5)
    found = vectors.top_k(frame, F.col("vec_id") % 10 == 0, query_block=16, candidate_block=50)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in data if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for n, (i, v) in enumerate(usable):
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for m, (j, w) in enumerate(usable) if m != n and len(w) == len(v)]
            expected += [(i, r + 1, j, -s) for r, (s, j) in enumerate(sorted(scores)[:5])]
    assert got == sorted(expected)
    assert vectors.top_k(frame.limit(0), F.lit(True)).count() == 0


def slow_rule(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_url_rules_and_model(spark):
    good = [f"https://shop{i}.com/item/{i}" for i in range(40)]
    bad = [f"http://spam.net/{('es', 'fr')[i % 2]}/win-{i}" for i in range(40)]
    odd = ["HTTP://WWW.Example.COM/en/1", "http://example.com/en/?q", "x://a.example.com/en/x#y", "ftp://net/es/", "notcom/", None, "", "http://com",
           "http://a.com?x://b.net/es/", "http://a.net\n/es/", "https://shop9.org/item/77", "http://spam.org/es/win-5", "http://spam.org/es/win-5"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(good + bad + odd)], "page_id long, url string, verdict string")
    rows = urls.judge_urls(pages, URL_RULES).collect()
    assert len(rows) == pages.count()
    for r in rows:
        host, path, rule, verdict = slow_rule(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    verdicts = {r.url: r.verdict for r in rows}
    assert verdicts["https://shop9.org/item/77"] == "allow" and verdicts["http://spam.org/es/win-5"] == "block"
    assert urls.judge_urls(pages.limit(0), URL_RULES).count() == 0
