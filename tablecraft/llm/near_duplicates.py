"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Every shingle flips one bit of a wide parity sketch, so the distance between two
sketches never exceeds the number of shingles that only one text has.  Similar
texts differ in at most ``d`` shingles, so of ``d + 1`` segments of the sketch one
is equal (the pigeonhole principle): texts of a size band are joined on segments,
compared by short sketches, and verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, stored, whole_text
from tablecraft.llm.graphs import connected_components
from tablecraft.session import ship_package

SHINGLE, PERCENT = 5, 80
# Sizes at which bands of texts begin; a short sketch has four bits for each shingle of its band's least size, and LEAST_BITS at least.
BANDS, LEAST_BITS = tuple(64 * 4**i for i in range(12)), 1024
# Shingles in a thousandth of a slice's texts are common; so many of them at most are told to all tasks.
COMMON_SHARE, COMMON_LIMIT = 0.001, 200_000
# Nodes of one key that are paired with each other; of more, each is compared with the centre.
CROWD = 16
# About 40 MB of ids.
BROADCAST_ROWS = 1_000_000
SLICE_BYTES, CACHED_WORDS = 1 << 21, 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _WordHashes(dict):
    """Hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; words are compared without the case of A-Z.

    A text of fewer words is one shingle; one without words has none.
    """
    known = _WordHashes()
    powers = [np.uint64(pow(MULTIPLIER, i, 2**64)) for i in range(SHINGLE)]
    for text in texts:
        words = text.encode().lower().split()  # for bytes: A-Z only, and the space and \t to \r
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        places = max(len(words) - SHINGLE + 1, min(len(words), 1))
        sums = np.full(places, min(len(words), SHINGLE), dtype=np.uint64)
        for i, power in enumerate(powers[:len(words)]):
            sums += hashes[i:i + places] * power
        yield np.unique(_mixed(sums))


def _node(shingles: np.ndarray) -> int:
    """64-bit hash of a set, which stands for all texts that have it."""
    return int(_mixed(np.add.reduce(_mixed(shingles + np.uint64(MULTIPLIER)), keepdims=True)).view(np.int64)[0])


def _band(size: int) -> int:
    return int(np.searchsorted(BANDS, size, side="right"))


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch as 64-bit words; each shingle flips one bit."""
    bits = max(LEAST_BITS, 4 * BANDS[max(0, _band(len(shingles)) - 1)])
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in slices of about ``SLICE_BYTES`` of text, so that few sets are held at a time."""
    for batch in batches:
        ends = batch["text"].str.len().cumsum() // SLICE_BYTES
        for _, part in batch.groupby(ends, sort=False):
            yield part.reset_index(drop=True)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, set hash and short sketch per text; the first row also has its slice's common shingles."""
    for batch in _slices(batches):
        sets = list(shingle_sets(batch["text"]))
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        common = counts >= max(3, COMMON_SHARE * len(sets))
        found = [{"shingle": int(s), "n": int(n)} for s, n in zip(shingles[common].view(np.int64), counts[common])]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "node": [_node(s) for s in sets], "size": [len(s) for s in sets],
            "sketch": [short_sketch(s) for s in sets], "common": [found] + [None] * (len(sets) - 1)})


def segment_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys of which two similar texts share at least one.

    Common shingles are segments by themselves and come last in the order of
    keys, which is the same for all texts; any such order finds every pair.  A
    text near the lower end of its band also gets the keys of the band below.
    """
    size = len(shingles)
    differ = (100 - PERCENT) * size // PERCENT  # shingles that only one of two similar texts has, at most
    at = np.searchsorted(common, shingles)
    usual = common[np.minimum(at, len(common) - 1)] == shingles if len(common) else np.zeros(size, bool)
    rare, usual = shingles[~usual], shingles[usual]
    band = _band(size)
    bands = [band] + [band - 1] * (band > 0 and size * PERCENT < 100 * BANDS[band - 1])
    keys = []
    for band in bands if size else ():
        if band and len(rare):  # in the lowest band every shingle has a segment of its own
            segment = rare % np.uint64(2 * BANDS[band - 1])
            order = np.argsort(segment)
            segment = segment[order]
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            own = np.sort(_mixed(np.bitwise_xor.reduceat(rare[order], starts)))
        else:
            own = rare
        own = np.concatenate([own[:differ + 1], usual[:max(0, differ + 1 - len(own))]])
        keys.append(own * np.uint64(2 * band + 1))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _folded(sketch: str, words: Column) -> Column:
    """A sketch brought to ``words`` words: places that coincide there are combined, as if sketched with fewer bits."""
    times = F.size(sketch) / words
    part = lambda i: lambda k: F.get(sketch, (i + k * words).cast("int"))
    fold = lambda i: F.aggregate(F.transform(F.sequence(F.lit(0), (times - 1).cast("int")), part(i)), F.lit(0).cast("long"),
                                 lambda x, y: x.bitwiseXOR(y))
    return F.when(times == 1, F.col(sketch)).otherwise(F.transform(F.sequence(F.lit(0), words - 1), fold))


def _pair_condition() -> Column:
    """Sizes and short sketches allow the similarity."""
    words = F.least(F.size("sketch_a"), F.size("sketch_b"))
    distance = F.aggregate(
        F.zip_with(_folded("sketch_a", words), _folded("sketch_b", words), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, x: total + x)
    return F.when(100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b"),
                  (100 + PERCENT) * distance <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b")))


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, shingles`` of the ``wanted`` nodes, from one text each.

    The wanted ids are stored and counted first.  Up to ``BROADCAST_ROWS`` of them are
    sent to all tasks, so that texts need no shuffle; more are joined by Spark's choice.
    """
    wanted = stored(wanted.distinct().join(nodes, "node").select(
        "node", F.col("text.text_hash").alias("hash"), F.col("text.doc_id").alias("id")), "wanted-texts")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            yield pd.DataFrame({"node": batch["node"], "shingles": [s.view(np.int64) for s in shingle_sets(batch["text"])]})

    same = (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return stored(docs.join(wanted, same).select("node", "text").mapInPandas(sets, "node long, shingles array<long>"),
                  "shingle-sets")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of nodes (``a, b``) that are similar, by their full shingle sets.

    Pairs are compared by short sketches first; of the nodes that remain, one text
    each is read again.
    """
    side = lambda s: nodes.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    near = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(_pair_condition()).select("a", "b"), "pairs")
    full = _full_sets(near.select(F.col("a").alias("node")).union(near.select("b")), nodes, docs)
    of = lambda s: full.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (near.join(of("a"), "a").join(of("b"), "b")
            .where((100 + PERCENT) * shared >= PERCENT * (F.size("set_a") + F.size("set_b"))).select("a", "b").distinct())


def _candidate_keys(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``key, node`` for keys that several nodes have."""
    told = docs.sparkSession.sparkContext.broadcast(common)  # COMMON_LIMIT values at most

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            sets = list(shingle_sets(batch["text"]))
            own = [segment_keys(s, told.value).view(np.int64) for s in sets]
            yield pd.DataFrame({"key": np.concatenate(own), "node": np.repeat([_node(s) for s in sets], [len(k) for k in own])})

    rows = docs.select("text").mapInPandas(keys, "key long, node long")
    of_key = Window.partitionBy("key")
    return rows.withColumn("first", F.min("node").over(of_key)).withColumn("last", F.max("node").over(of_key)).where(
        "first < last").select("key", "node").distinct()


def _pairs_around_centres(stars: DataFrame, groups: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of nodes (``a, b``) in different components that have one centre and may be similar.

    At least one of the two, ``a``, is not similar to the centre.  Then ``b`` can
    only be similar to it if they share more than about half of the shingles in
    which ``b`` differs from the centre.  So nodes are joined on those differences,
    the ones that the centre lacks first, and not on what all copies of the centre
    have in common: edited copies of one text meet only where their edits agree.
    """
    of = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"component_{s}"))
    members = stars.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", F.coalesce("component_a", "a").alias("component"),
        (F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).alias("unlike"))
    open_centres = members.groupBy("b").agg(F.count("*").alias("n"), F.max("unlike").alias("any")).where("n > 1 and any").select("b")
    members = stored(members.join(open_centres, "b"), "members")
    full = _full_sets(members.select(F.col("a").alias("node")).union(members.select("b")), nodes, docs)
    of = lambda s: full.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}"))
    size = F.size("set_a")
    differences = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
    # Of so many differences, in one order for all, a similar node has at least one: in general, and if it is unlike the centre.
    general = F.floor((100 - PERCENT) * size / PERCENT) + 1
    strict = F.ceil(((100 + PERCENT) * F.size("differences") + (100 - PERCENT) * (size - F.size("set_b"))) / (2 * (100 + PERCENT)))
    of_difference = Window.partitionBy("centre", "difference")
    shared = stored(
        members.join(of("a"), "a").join(of("b"), "b").withColumn("differences", differences)
        .select("a", F.col("b").alias("centre"), "component", "unlike", strict.alias("strict"),
                F.posexplode(F.slice("differences", F.lit(1), general.cast("int"))).alias("place", "difference"))
        .withColumn("least", F.min("component").over(of_difference)).withColumn("most", F.max("component").over(of_difference))
        .where("least < most").select("a", "centre", "component", "unlike", "difference", (F.col("place") < F.col("strict")).alias("early")),
        "differences")
    return (
        shared.where("unlike").alias("x").join(
            shared.where("early").alias("y"),
            F.expr("x.centre = y.centre and x.difference = y.difference and x.component <> y.component"))
        .select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct())


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Documents with the same set are one node.  The centre of a key is its node with
    the most shared keys, as an original has among its edited copies; each node is
    compared with the centre of most of its keys, which joins groups of any size by
    few pairs.  Then pairs that are still in different components are compared if
    they share a key.  Of a key that more than ``CROWD`` nodes have, all are compared
    with its centre, and with each other where they differ from it alike, so no link
    between components is missed and no crowd is paired whole.  Texts without words have
    no shingles and are linked with nothing.  Rows without ``doc_id`` take part.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = stored(texts.mapInPandas(
        _describe, "doc_id long, text_hash long, node long, size long, sketch array<long>, "
                   "common array<struct<shingle: long, n: long>>"), "shingle-sketches")
    top = (rows.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_LIMIT).select("shingle").toPandas())
    common = np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))
    nodes = rows.where("size > 0").groupBy("node").agg(
        F.min(F.struct("text_hash", "doc_id")).alias("text"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    keys = stored(_candidate_keys(texts, common), "keys")
    of_key = Window.partitionBy("key")
    ranked = stored(keys.join(keys.groupBy("node").agg(F.count("*").alias("shared")), "node").select(
        "key", "node", F.max(F.struct("shared", "node")).over(of_key)["node"].alias("centre")), "key-centres")
    stars = stored(
        ranked.where("node <> centre").groupBy("node", "centre").agg(F.count("*").alias("n"))
        .groupBy(F.col("node").alias("a")).agg(F.max_by("centre", F.struct("n", "centre")).alias("b")), "centres")
    links = _verified(stars, nodes, texts)
    groups = stored(connected_components(links), "components")

    placed = ranked.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = stored(
        placed.withColumn("open", F.min("component").over(of_key) < F.max("component").over(of_key))
        .withColumn("crowded", F.count("*").over(of_key) > CROWD).where("open").drop("open"), "open-keys")
    few, crowded = mixed.where("not crowded"), mixed.where("crowded and node <> centre")
    around = stored(crowded.select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(), "crowds")
    apart = (
        few.alias("x").join(few.alias("y"), F.expr("x.key = y.key and x.component < y.component"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .union(around).union(_pairs_around_centres(around, groups, nodes, texts)).distinct())
    more = _verified(apart, nodes, texts)
    groups = connected_components(links.union(more))

    members = rows.join(groups, "node", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component"))
    names = members.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates: the one with the smallest ``doc_id``.

    Columns stay as they are; documents are told apart by ``doc_id``, and those
    without one stay.
    """
    gone = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return similar_documents(documents(spark, base_dir))
