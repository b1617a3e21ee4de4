"""Removal of repeated passages: every byte inside a 200-byte string that also stands elsewhere.

Two equal strings choose the same anchor, the run of ``ANCHOR`` bytes with the
least hash in them.  A text is therefore cut into blocks, each with the starts of
the strings that share an anchor.  Blocks that are equal as a whole are repeated as
a whole.  Where an anchor has different blocks, their suffixes and prefixes at the
anchor are merge-sorted; prefix hashes and a binary search give the common
extension of two places in a logarithmic number of steps, and found extensions
are verified on the bytes.

A line that many texts hold in different surroundings gives one anchor very many
blocks.  Strings around an anchor that begin ``low`` to ``high`` bytes before it
all hold the bytes from ``low`` before the anchor to ``LENGTH - high`` after its
start.  Crowded groups are therefore split by halves of that range and by these
common bytes, until each group is small enough to be sorted in one task.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from functools import cmp_to_key, reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, stored, whole_text
from tablecraft.session import ship_package

LENGTH, ANCHOR = 200, 64
STARTS = LENGTH - ANCHOR + 1  # places of an anchor in a string
BASE, WORD = 0x9E3779B97F4A7C15, 2**64
BLOCKS = "text_key long, start int, starts int, place int, anchor long, block long"
# Most blocks that are sorted together, and what tells such groups apart.
CROWD, GROUP = 1000, ["anchor", "low", "high", "core"]


class _Powers:
    """``base`` to the power of 0, 1, ... modulo 2**64; the table grows with the longest text."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, np.uint64)

    def first(self, count: int) -> np.ndarray:
        if count > len(self.table):
            steps = np.full(max(count, 2 * len(self.table)), self.base, dtype=np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:count]


POWERS, INVERSES = _Powers(BASE), _Powers(pow(BASE, -1, WORD))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of the prefixes of ``data``; any substring's hash takes two look-ups."""

    def __init__(self, data: bytes):
        self.data = data
        values = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        self.powers = POWERS.first(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:-1], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings, wherever they stand."""
        return _mixed((self.sums[ends] - self.sums[starts]) * INVERSES.first(len(self.data) + 1)[starts])

    def _same(self, a: int, b: int, size: int) -> bool:
        """Whether the substrings of ``size`` at ``a`` < ``b`` have equal hashes."""
        left, right = int(self.sums[a + size]) - int(self.sums[a]), int(self.sums[b + size]) - int(self.sums[b])
        return (left * int(self.powers[b - a]) - right) % WORD == 0

    def common(self, a: int, b: int, limit: int, back: bool = False) -> int:
        """Length, up to ``limit``, of the longest string that starts (or, going ``back``, ends) at both places."""
        a, b = min(a, b), max(a, b)
        low, high = 0, limit
        while low < high:
            size = (low + high + 1) // 2
            low, high = (size, high) if self._same(a - size * back, b - size * back, size) else (low, size - 1)
        cut = low * back
        if self.data[a - cut:a - cut + low] != self.data[b - cut:b - cut + low]:  # the hashes collided
            step = -1 if back else 1
            return next(i for i in range(low) if self.data[a - back + i * step] != self.data[b - back + i * step])
        return low


def text_blocks(data: bytes) -> tuple[np.ndarray, ...]:
    """Blocks of a text: first start, number of starts, place of the anchor in the block, hashes of anchor and block."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = PrefixHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    runs = hashes.of(places, places + ANCHOR)
    # Of equal hashes the last place counts, which depends on the string alone.
    low = np.uint64(2**31 - 1)
    least = (runs & ~low) | (low - places.astype(np.uint64))
    width = 1
    while 2 * width <= STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (STARTS - width)], least[STARTS - width:])
    at = (low - (least & low)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    return first, last - first + 1, at[first] - first, runs[at[first]], hashes.of(first, last + LENGTH)


def _find_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in BLOCKS.split(", ")][1:]
    for batch in batches:
        found = [text_blocks(text.encode()) for text in batch["text"]]
        columns = [np.concatenate(c) for c in zip(*found)]
        columns[3:] = [c.view(np.int64) for c in columns[3:]]
        yield pd.DataFrame({"text_key": np.repeat(batch["text_key"].to_numpy(), [len(f[0]) for f in found]),
                            **dict(zip(names, columns))})


def repeated_starts(members: list[tuple[int, int, int]], hashes: PrefixHashes) -> list[list[tuple[int, int]]]:
    """Per block of one anchor, ranges of starts whose string stands in another of the blocks too.

    ``members`` are begin, end and place of the anchor in ``hashes.data``.  The blocks
    are sorted by what follows the anchor and by what precedes it.  Groups of blocks
    with the longest common continuation are joined first; in a joined group only
    neighbours by what precedes can add to what is known, so few pairs are looked at.
    """
    def extension(x: int, y: int, back: bool) -> int:
        room = lambda m: m[2] - m[0] if back else m[1] - m[2]
        return hashes.common(members[x][2], members[y][2], min(room(members[x]), room(members[y])), back)

    def compare(back: bool):
        def order(x: int, y: int) -> int:
            size = extension(x, y, back)
            step = lambda m: m[2] - 1 - size if back else m[2] + size
            value = lambda m: hashes.data[step(m)] if m[0] <= step(m) < m[1] else -1
            return value(members[x]) - value(members[y])
        return cmp_to_key(order)

    numbers = range(len(members))
    after = sorted(numbers, key=compare(False))
    before = sorted(numbers, key=compare(True)) if len(members) > 2 else list(numbers)
    rank = {x: i for i, x in enumerate(before)}
    groups = {x: [rank[x]] for x in numbers}
    ranges: list[list[tuple[int, int]]] = [[] for _ in numbers]
    for _, x, y in sorted(((extension(x, y, False), x, y) for x, y in zip(after, after[1:])), reverse=True):
        small, large = sorted((groups[x], groups[y]), key=len)
        for r in small:
            place = bisect(large, r)
            for near in large[max(0, place - 1):place + 1]:
                one, other = before[r], before[near]
                left, right = extension(one, other, True), extension(one, other, False)
                if left + right >= LENGTH:
                    for m in (one, other):
                        anchor = members[m][2] - members[m][0]
                        ranges[m].append((anchor - left, anchor + right - LENGTH))
            insort(large, r)
        for r in small:
            groups[before[r]] = large
        groups[x] = groups[y] = large
    return ranges


def _sort_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated starts of blocks that arrive ordered by ``GROUP``."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, group in groupby(rows, key=lambda row: (row.anchor, row.low, row.high, row.core)):
        group = list(group)
        ends = np.cumsum([len(row.data) for row in group]).tolist()
        members = [(end - len(row.data), end, end - len(row.data) + row.place) for row, end in zip(group, ends)]
        found = repeated_starts(members, PrefixHashes(b"".join(row.data for row in group)))
        out = [(row.text_key, row.start + a, row.start + b) for row, ranges in zip(group, found) for a, b in ranges]
        if out:
            yield pd.DataFrame(out, columns=["text_key", "low", "high"])


def _cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted blocks of each text."""
    for batch in batches:
        out = []
        for key, text, blocks in zip(batch["text_key"], batch["text"], batch["blocks"]):
            data = text.encode()
            out += [(key, b["start"], b["starts"], b["place"], b["anchor"], data[b["start"]:b["start"] + b["starts"] + LENGTH - 1])
                    for b in blocks]
        yield pd.DataFrame(out, columns=["text_key", "start", "starts", "place", "anchor", "data"])


def split_crowds(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of at most ``CROWD`` blocks that may share strings, and the starts found repeated on the way.

    ``members`` are different blocks (``text_key, start, starts, place, anchor, data``).
    Any two that share a string meet in a group or have that string among the found
    starts.  Where blocks agree on all their strings of a half, these are found, and
    one block stands for the others from there on; so a half of a single start
    leaves no group.
    """
    parts = members.withColumns({"low": F.lit(0), "high": F.lit(STARTS - 1), "core": F.lit(0).cast("long")})
    groups, found = [], []
    while True:
        sizes = stored(parts.groupBy(*GROUP).agg(F.count("*").alias("size")).where("size > 1"), "group-sizes")
        groups.append(parts.join(sizes.where(F.col("size") <= CROWD).drop("size"), GROUP))
        crowds = sizes.where(F.col("size") > CROWD).drop("size")
        if crowds.isEmpty():
            break
        middle = F.expr("(low + high) div 2").cast("int")
        halves = stored(
            parts.join(crowds, GROUP).drop("core")
            .withColumn("half", F.explode(F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))))
            .withColumns({"low": F.col("half.low"), "high": F.col("half.high")}).drop("half")
            # The block's own strings of the half begin ``near`` to ``far`` bytes before the anchor.
            .withColumns({"near": F.expr("greatest(low, place - starts + 1)"), "far": F.expr("least(high, place)")})
            .where("near <= far")
            .withColumn("span", F.expr(f"substring(data, place - far + 1, {LENGTH} + far - near)"))
            .withColumn("span", F.struct(F.xxhash64("span").alias("a"), F.xxhash64(F.lit(1), "span").alias("b"))), "halves")
        same = stored(halves.groupBy("anchor", "near", "far", "span").agg(
            F.count("*").alias("size"), F.min(F.struct("text_key", "start")).alias("one")).where("size > 1").drop("size"), "equal-halves")
        halves = halves.join(same, ["anchor", "near", "far", "span"], "left")
        found.append(halves.where("one is not null").select(
            "text_key", F.expr("start + place - far").alias("low"), F.expr("start + place - near").alias("high")))
        parts = stored(
            halves.where("one is null or (one.text_key = text_key and one.start = start)")
            .withColumn("core", F.expr(f"xxhash64(substring(data, place - low + 1, {LENGTH} - high + low))"))
            .select(*members.columns, "low", "high", "core"), "halves")
    nothing = members.sparkSession.createDataFrame([], "text_key long, low int, high int")
    return reduce(DataFrame.unionByName, groups), reduce(DataFrame.union, found, nothing)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``spans`` (array of ``low, high``: byte ranges, unordered) of texts with repeated strings."""
    blocks = stored(texts.select("text_key", "text").mapInPandas(_find_blocks, BLOCKS), "text-blocks")
    anchors = stored(blocks.groupBy("anchor").agg(
        F.count("*").alias("uses"), (F.min("block") < F.max("block")).alias("mixed")).where("uses > 1").drop("uses"), "shared-anchors")
    blocks = stored(blocks.join(anchors, "anchor"), "shared-blocks")
    kinds = stored(blocks.groupBy("anchor", "block", "mixed").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "starts", "place")).alias("one")), "different-blocks")
    wanted = kinds.where("mixed").groupBy("one.text_key").agg(
        F.collect_list(F.struct("anchor", "one.start", "one.starts", "one.place")).alias("blocks"))
    members = stored(
        texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("text_key", "text", "blocks")
        .mapInPandas(_cut_blocks, "text_key long, start int, starts int, place int, anchor long, data binary"), "block-bytes")
    groups, found = split_crowds(members)
    part = stored(groups.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(
        _sort_blocks, "text_key long, low int, high int").union(found), "repeated-starts")
    whole = blocks.join(kinds.where("copies > 1").select("anchor", "block"), ["anchor", "block"]).select(
        "text_key", F.col("start").alias("low"), (F.col("start") + F.col("starts") - 1).alias("high"))
    return whole.union(part).groupBy("text_key").agg(
        F.collect_set(F.struct("low", (F.col("high") + LENGTH).alias("high"))).alias("spans"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data, kept, end, removed, runs = text.encode(), [], 0, 0, 0
            for low, high in sorted((s["low"], s["high"]) for s in (spans if spans is not None else ())):
                if low > end or not runs:
                    kept.append(data[end:low])
                    runs += 1
                    end = low
                removed += max(0, high - end)
                end = max(end, high)
            out.append((doc_id, len(data), removed, runs, b"".join(kept) + data[end:]))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept`` (the bytes that stay).

    Every copy of a repeated string goes, the first one too.  Texts are bytes in
    UTF-8, so what is kept may begin or end inside a character.  Null texts are
    empty; shorter texts than ``LENGTH`` stay whole.  Repeated rows are copies.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_key", F.xxhash64("doc_id", "text"))
    return texts.join(repeated_spans(texts), "text_key", "left").select("doc_id", "text", "spans").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated passages from all stored documents."""
    return remove_repeated_passages(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
