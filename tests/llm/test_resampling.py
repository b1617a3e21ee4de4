"""The importance draw against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tablecraft.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % resampling.BUCKETS for f in features]


def test_draw_matches_a_plain_computation(spark):
    draw = np.random.default_rng(8)
    words = "Alpha beta-gamma ÉTÉ x9 straße K delta, eps zeta eta".split(" ")
    texts = [" ".join(draw.choice(words, n)) for n in draw.integers(0, 70, 300)] + [None, "", "Üb", "a b", "y " * 20_000]
    ids = [*range(300), 2**60 + 1, 2**60 + 2, None, 7, 7]
    docs = spark.createDataFrame([(i, t, "r") for i, t in zip(ids, texts)], "doc_id long, text string, rank string").repartition(5)
    target = ["alpha beta alpha beta", "x9 x9 zeta", None]
    corpus, wanted = Counter(b for t in texts for b in runs(t)[1]), Counter(b for t in target for b in runs(t)[1])
    s_all, t_all = (sum(c.values()) + resampling.BUCKETS for c in (corpus, wanted))
    rows = []
    for i, text in zip(ids, texts):
        n, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * t / ((corpus[b] + 1) * u))) for b in buckets
                     for t, u in [(s_all, t_all)])
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([-1 if i is None else i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), 0])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:len(able) // 20], 1):
        row[5] = rank
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).fillna(-1, ["doc_id"]).fillna(0, ["rank"])
    assert sorted(map(list, got.collect())) == sorted(rows)


def test_ranks_are_exact_with_many_ties(spark):
    rows = [(i, 5 if i % 3 else i % 11 - 20) for i in range(5000)]
    df = spark.createDataFrame(rows, "doc_id long, score long").repartition(6)
    ranked = {r["rank"]: (r.doc_id, r.score) for r in resampling.rank_by_score(df, runs=9).collect()}
    assert [ranked[i + 1] for i in range(5000)] == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
