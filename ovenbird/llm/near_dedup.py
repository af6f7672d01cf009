"""Near-duplicate documents by consistent weighted sampling of their word shingles.

A document is the bag of its runs of five words, weighted by term frequency and inverse document
frequency.  Improved consistent weighted sampling draws shingles so that two documents agree in a draw with
the probability of their weighted Jaccard similarity.  Bands of draws that agree make candidates,
whose similarity is then computed from their texts.

Shingles of a text with very many near copies are common, so weights alone would leave little but the
copies' differences.  Hence draws are also made with all shingles alike, and two texts are similar if
either the weighted or the plain Jaccard similarity says so.

Within a group of candidates, the most central text is compared with all others, so a large group of copies costs one
comparison for each member.  What draws miss by chance is found exactly afterwards: similar texts always share one of
their rarest shingles, so texts of different classes that do are compared as well.  In such a group
a few texts have their turn, then more and more at once, until everyone outside one class had one.  Outlines of the texts rule out most
pairs for certain, without the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbird.llm.components import connected
from ovenbird.llm.slots import cannot_match, may_match
from ovenbird.llm.storage import saved
from ovenbird.llm.tokens import Words, blocks, find_words, mix, windows

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 16, 6
COMMON = 0.05  # share of documents from which a shingle's frequency is told apart; rarer ones weigh the same
LEAST_COMMON = 20  # documents that a common shingle is in at least, or else chance would set weights in small corpora
TURNS_GROW = 16  # times as many texts of a group have their turn at once as in the turn before
USUAL = -math.log(COMMON)  # weight of a shingle that isn't common
SLOTS = 1 << 18
OUTLINE_BITS = 1 << 9, 1 << 16  # at least and at most
OUTLINE = "struct<n: bigint, weight: double, bits: binary>"  # see ``outlines``
SHARES = 250  # steps in which the part of a text after a shingle is told
SLACK = 1e-6  # for rounding in sums of weights
HASH_BITS = 44  # of a shingle; the other bits hold its document

_DRAWS = np.random.default_rng(7)
_R, _C, _BETA = _DRAWS.gamma(2, 1, 1 << 16), np.log(_DRAWS.gamma(2, 1, 1 << 16)), _DRAWS.random(1 << 16)
_TURNS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Rarity:
    """Weights of shingles: the logarithm of the inverse share of documents that have one, at most that of ``COMMON``."""

    common: np.ndarray  # sorted hashes of the shingles in at least that share of documents
    weight: np.ndarray
    fill: np.ndarray  # how many shingles of the documents each hash slot has

    def of(self, shingles: np.ndarray) -> np.ndarray:
        result = np.full(len(shingles), USUAL)
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            hit = self.common[place] == shingles
            result[hit] = self.weight[place[hit]]
        return result


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every shingle; a document of fewer words, but not none, is one shingle."""
    at, hashes = windows(words, SHINGLE)
    docs = [np.searchsorted(words.first, at, "right") - 1]
    parts = [hashes]
    length = np.diff(words.first)
    for n in range(1, SHINGLE):
        if (length == n).any():
            at, hashes = windows(words, n)
            doc = np.searchsorted(words.first, at, "right") - 1
            docs.append(doc[length[doc] == n])
            parts.append(hashes[length[doc] == n])
    return np.concatenate(docs), np.concatenate(parts)


def distinct_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of each document's different shingles, by document."""
    doc, hashes = shingles(words)
    both = np.sort(_joint(doc, hashes >> np.uint64(64 - HASH_BITS)))
    new = np.flatnonzero(np.r_[True, both[1:] != both[:-1]]) if len(both) else doc
    return (both[new] >> np.uint64(HASH_BITS)).view(np.int64), both[new] & np.uint64((1 << HASH_BITS) - 1), np.diff(np.r_[new, len(both)])


def _joint(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Document and hash in one number, which sorts much faster than two; a block has few enough documents."""
    return (doc.astype(np.uint64) << np.uint64(HASH_BITS)) | hashes


def slot_counts(documents: DataFrame) -> DataFrame:
    """How many shingles of the texts, each counted once a text, fall into each used hash slot: slot and n."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch["text"]):
                np.add.at(count, distinct_shingles(find_words(data, offsets, "alphanumeric"))[1] % np.uint64(SLOTS), 1)
        used = np.flatnonzero(count)
        yield pa.record_batch({"slot": used, "n": count[used]})

    return documents.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def learn_rarity(documents: DataFrame) -> Rarity:
    """Document frequencies of common shingles, over all documents.

    The first pass counts shingles by hash slot, of which there is a fixed number; the second counts those
    in slots that could hold a common one.  So rare shingles, nearly all of them, are never shuffled.
    A shingle is in this share of documents at least, so their number is bounded by the length of
    documents and not by how many there are.
    """
    texts = documents.select("text")
    total = documents.count()
    least = max(LEAST_COMMON, COMMON * total)
    counts = slot_counts(texts).toArrow()
    fill = np.zeros(SLOTS, np.int64)
    fill[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    full = fill >= least

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch["text"]):
                found = distinct_shingles(find_words(data, offsets, "alphanumeric"))[1]
                found, n = np.unique(found[full[found % np.uint64(SLOTS)]], return_counts=True)
                yield pa.record_batch({"shingle": found.view(np.int64), "n": n})

    common = texts.mapInArrow(hashes, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
    common = sorted((r.shingle % 2**64, math.log(max(total, 1) / r.n)) for r in common)
    return Rarity(np.array([h for h, _ in common], np.uint64), np.array([w for _, w in common]), fill)


def _ordered(x: np.ndarray) -> np.ndarray:
    """Unsigned numbers in the order of the given floats, in the upper half of 64 bits."""
    bits = x.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)


def _draw(place: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Rank of a shingle in one draw, lower first, and below it a hash of the level that was drawn."""
    level = np.floor(np.log(weight) / _R[place] + _BETA[place])
    rank = _C[place] - _R[place] * (level - _BETA[place] + 1)
    return _ordered(rank) | (mix(level.astype(np.int64).view(np.uint64)) >> np.uint64(32))


_USUAL = _draw(np.arange(1 << 16), np.full(1 << 16, USUAL))  # of shingles that aren't common


def draws(words: Words, rarity: Rarity) -> tuple[np.ndarray, np.ndarray]:
    """Documents that have shingles, and 32 bits for what each draws: by weighted (0) or plain (1) draws, document and draw."""
    doc, found, times = distinct_shingles(words)
    if not len(doc):
        return doc, np.zeros((2, 0, BANDS * ROWS), np.uint64)
    weight = np.maximum(times * rarity.of(found), 1e-6)
    odd = np.flatnonzero(weight != USUAL)
    low = mix(found) >> np.uint64(32)
    start = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    result = np.zeros((2, len(start), BANDS * ROWS), np.uint64)
    for k, turn in enumerate(_TURNS):
        place = ((found * turn) >> np.uint64(48)).view(np.int64)
        drawn = _USUAL.take(place, mode="clip")
        drawn ^= low
        result[:, :, k] = np.minimum.reduceat(drawn, start)
        if len(odd):
            drawn[odd] = _draw(place[odd], weight[odd]) ^ low[odd]
            result[0, :, k] = np.minimum.reduceat(drawn, start)
    return doc[start], result & np.uint64(0xFFFFFFFF)


def band_keys(words: Words, rarity: Rarity) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, each with its document: of the weighted draws, and of the plain ones where they differ."""
    doc, drawn = draws(words, rarity)
    keys = np.zeros((2, len(doc), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        keys[:, :, k // ROWS] = mix(keys[:, :, k // ROWS] + drawn[:, :, k] + np.uint64(k))
    weighted, plain = keys
    at, band = np.nonzero(weighted != plain)
    return np.concatenate([np.repeat(doc, BANDS), doc[at]]), np.concatenate([weighted.ravel(), plain[at, band]])


def similarity(left: pa.Array, right: pa.Array, rarity: Rarity) -> np.ndarray:
    """Jaccard similarity of the texts in each row, weighted or plain, whichever is higher; 0 where one has no words."""
    sides = []
    for column in (left, right):
        parts = [(row, *distinct_shingles(find_words(data, offsets, "alphanumeric"))) for row, _, data, offsets in blocks(column)]
        sides.append([np.concatenate(x) for x in zip(*((doc + row, h, n) for row, doc, h, n in parts))] if parts else [np.zeros(0, np.int64)] * 3)
    doc, found, count = (np.concatenate(x) for x in zip(*sides))
    order = np.argsort(_joint(doc, found))
    doc, found, count = doc[order], found[order], (count * rarity.of(found))[order]
    both = np.flatnonzero((doc[1:] == doc[:-1]) & (found[1:] == found[:-1]))
    low = np.bincount(doc[both], np.minimum(count[both], count[both + 1]), len(left))
    total = np.bincount(doc, count, len(left))
    shared = np.bincount(doc[both], minlength=len(left))
    different = np.bincount(doc, minlength=len(left)) - shared
    return np.maximum(low / np.maximum(total - low, 1e-12), shared / np.maximum(different, 1))


def candidates(spark: SparkSession, documents: DataFrame, rarity: Rarity) -> DataFrame:
    """Band keys that more than one text has, with each of these texts: key, node and how many there are."""
    shared = spark.sparkContext.broadcast(rarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in blocks(batch["text"]):
                doc, keys = band_keys(find_words(data, offsets, "alphanumeric"), shared.value)
                yield pa.record_batch({
                    "key": keys.view(np.int64),
                    "node": batch["node"].take(pa.array(doc + row)),
                })

    keys = saved(spark, documents.select("node", "text").mapInArrow(run, "key long, node string").distinct(), "near-keys")
    groups = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return saved(spark, keys.join(groups, "key"), "near-groups")


def outlines(spark: SparkSession, documents: DataFrame, rarity: Rarity) -> DataFrame:
    """What tells most texts apart, for each one with words: node and outline.

    An outline holds the number and weight of the text's shingles, and for each of some hash slots whether an odd number of its
    shingles that aren't common are in it.
    """
    shared = spark.sparkContext.broadcast(rarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in blocks(batch["text"]):
                doc, found, times = distinct_shingles(find_words(data, offsets, "alphanumeric"))
                docs, doc, n = np.unique(doc, return_inverse=True, return_counts=True)
                rarity = shared.value.of(found)
                size = np.clip(1 << np.ceil(np.log2(n)).astype(np.int64), *OUTLINE_BITS)
                end = np.cumsum(size)
                slot = (end - size)[doc] + found.view(np.int64) % size[doc]
                odd = np.bincount(slot[rarity == USUAL], minlength=size.sum()) & 1
                bits = np.packbits(odd.astype(bool), bitorder="little").tobytes()
                outline = [pa.array(n), pa.array(np.bincount(doc, times * rarity, len(docs))), pa.array([bits[(e - s) // 8:e // 8] for s, e in zip(size, end)], pa.binary())]
                yield pa.record_batch({"node": batch["node"].take(pa.array(docs + row)), "outline": pa.StructArray.from_arrays(outline, ["n", "weight", "bits"])})

    return documents.select("node", "text").mapInArrow(run, f"node string, outline {OUTLINE}")


def promising(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs (left, right) but those whose outlines (left_outline, right_outline) rule out a similarity of ``least``.

    Each slot in which two outlines differ has a shingle that only one of the texts has, and similar texts have few.
    """
    most = (1 - least) / (1 + least)  # of the shingles of both texts together

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[x].flatten() for x in ("left_outline", "right_outline"))
            n, weight = (x.to_numpy() + y.to_numpy() for x, y in zip(left[:2], right[:2]))
            sizes = np.stack([pc.binary_length(x[2]).to_numpy() for x in (left, right)], axis=1)
            different = np.zeros(len(batch), np.int64)
            for size in np.unique(sizes, axis=0):
                rows = np.flatnonzero((sizes == size).all(axis=1))
                bits = (np.frombuffer(b"".join(x[2].take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1, size.min()) for x in (left, right))
                low, high = (np.bitwise_xor.reduce(x, axis=1) for x in bits)  # the longer one folded to the length of the other
                different[rows] = np.bitwise_count(low ^ high).sum(axis=1)
            keep = (different <= most * n + SLACK) | (different * USUAL <= most * weight + SLACK)
            yield batch.select(["left", "right"]).filter(pa.array(keep))

    return pairs.select("left", "right", "left_outline", "right_outline").mapInArrow(run, "left string, right string")


def similar_pairs(spark: SparkSession, documents: DataFrame, pairs: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """The pairs (left, right) of texts whose similarity is ``least`` or more."""
    shared = spark.sparkContext.broadcast(rarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                near = similarity(part["left_text"], part["right_text"], shared.value)
                yield part.select(["left", "right"]).filter(pa.array(near >= least))

    side = lambda name: may_match(documents.select(F.col("node").alias(name), F.col("text").alias(f"{name}_text")), pairs, name)
    return (
        pairs.join(side("left"), "left").join(side("right"), "right")
        .select("left", "right", "left_text", "right_text").mapInArrow(run, "left string, right string")
    )


def text_classes(spark: SparkSession, documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Texts that have a near duplicate, by the hash of the text: node and its class (the smallest node in it)."""
    rarity = learn_rarity(documents)
    texts = documents.select(_node().alias("node"), "text")
    groups = candidates(spark, texts, rarity)
    central = groups.groupBy("node").agg(F.sum("size").alias("links"))
    ranked = saved(spark, groups.join(central, "node").select("key", "node", "links"), "near-ranked")
    first = ranked.groupBy("key").agg(F.max(F.struct("links", "node")).alias("first")).select("key", F.col("first.node").alias("first"))
    turns = ranked.join(first, "key").select("key", "node", F.col("node").alias("class"), F.lit(SHARES).alias("share"), F.lit(False).alias("done"), (F.col("node") == F.col("first")).alias("turn"))
    links = new_links(spark, turns, texts, outlines_of(spark, texts, ranked, rarity), rarity, least)
    found = classes(spark, links)

    mixed = mixed_groups(spark, rare_groups(spark, texts, rarity, least), texts, found)
    told = outlines_of(spark, texts, mixed, rarity)
    at_once = TURNS_GROW
    open_groups = saved(spark, next_turns(mixed.withColumns({"done": F.lit(False), "turn": F.lit(False)}), found, at_once), "near-open")
    while not open_groups.isEmpty():
        new = new_links(spark, open_groups, texts, told, rarity, least)
        if not new.isEmpty():
            links = links.unionByName(new)
            found = classes(spark, links)
        at_once *= TURNS_GROW
        open_groups = saved(spark, next_turns(open_groups, found, at_once), "near-open")
    return found


def outlines_of(spark: SparkSession, texts: DataFrame, groups: DataFrame, rarity: Rarity) -> DataFrame:
    """The ``outlines`` of the texts in ``groups``, each once."""
    nodes = saved(spark, groups.select("node").distinct(), "near-nodes")
    return saved(spark, outlines(spark, may_match(texts, nodes, "node"), rarity).dropDuplicates(["node"]), "near-outlines")


def classes(spark: SparkSession, links: DataFrame) -> DataFrame:
    return saved(spark, connected(spark, links.select(F.col("left").alias("a"), F.col("right").alias("b"))), "near-classes")


def new_links(spark: SparkSession, groups: DataFrame, texts: DataFrame, told: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """Similar texts (left, right) of different classes, of which one has its turn in a group that both are in; ``told`` has their ``outlines``."""
    members = groups.join(told, "node")
    right = members.where("turn").select("key", F.col("node").alias("right"), F.col("class").alias("right_class"), F.col("outline").alias("right_outline"), F.col("share").alias("right_share"))
    met = members.withColumnsRenamed({"node": "left", "outline": "left_outline"}).join(right, "key").where("class != right_class").where(enough_left(least))
    pairs = saved(spark, promising(met, least).select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct(), "near-pairs")
    nodes = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    held = saved(spark, may_match(texts, nodes, "node").join(nodes, "node", "left_semi").dropDuplicates(["node"]), "near-texts")
    return saved(spark, similar_pairs(spark, held, pairs, rarity, least), "near-links")


def enough_left(least: float) -> Column:
    """Whether two texts of a group can have that similarity if what they share comes after its shingle."""
    left = lambda side, share, part: F.col(f"{side}_outline.{part}") * F.col(share) / SHARES
    both = lambda part: F.col(f"left_outline.{part}") + F.col(f"right_outline.{part}")
    return F.greatest(*(
        F.least(left("left", "share", part), left("right", "right_share", part)) + SLACK - least / (1 + least) * both(part) for part in ("n", "weight"))) >= 0


def next_turns(groups: DataFrame, found: DataFrame, at_once: int) -> DataFrame:
    """Groups with pairs yet to compare: key, node, share, its class, whether it is done, and whether it has its turn now.

    Two texts of different classes aren't both in the class with the most texts to come, so that one needs
    no turns.  About ``at_once`` of a group's others are next, or all if there are no more.
    """
    members = groups.select("key", "node", "share", (F.col("done") | F.col("turn")).alias("done")).join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    largest = F.max(F.struct("waiting", "class"))
    others = (
        members.groupBy("key", "class").agg(F.count_if(~F.col("done")).alias("waiting"))
        .groupBy("key").agg(largest["class"].alias("largest"), (F.sum("waiting") - largest["waiting"]).alias("waiting")).where("waiting > 0")
    )
    chosen = F.pmod(F.xxhash64("node"), F.col("waiting")) < at_once
    return members.join(others, "key").select("key", "node", "share", "class", "done", (~F.col("done") & (F.col("class") != F.col("largest")) & chosen).alias("turn"))


def rare_groups(spark: SparkSession, documents: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """Groups of texts so that any two with a similarity of ``least`` or more are in one together: key, id (a hash of node) and share.

    Each group shares a shingle that is one of the rarest of each text.  What similar texts share is at least that part of
    either.  So seen from the rarest shingle that they share, as large a part of both texts is left, whatever the order is.
    Here it is that of how full the shingles' hash slots are.  ``share`` is the part of the text from that shingle on,
    rounded up.  For the smaller of two similar texts it is even larger than for the other, so groups without such a text
    are left out.  Shingles with the same texts make one group.
    """
    shared = spark.sparkContext.broadcast(rarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = shared.value
        for batch in batches:
            for row, _, data, offsets in blocks(batch["text"]):
                doc, found, times = distinct_shingles(find_words(data, offsets, "alphanumeric"))
                order = np.lexsort((found, rarity.fill[found % np.uint64(SLOTS)], doc))
                doc, found, weight = doc[order], found[order], (times * rarity.of(found))[order]
                share = np.zeros(len(doc))
                for part in (np.ones(len(doc)), weight):
                    whole = np.bincount(doc, part, len(batch))
                    share = np.maximum(share, (np.cumsum(whole)[doc] - np.cumsum(part) + part) / np.maximum(whole[doc], SLACK))
                keep = share >= least - SLACK
                yield pa.record_batch({
                    "shingle": found[keep].view(np.int64), "id": batch["id"].take(pa.array(doc[keep] + row)),
                    "share": np.ceil((share[keep] + SLACK) * SHARES).astype(np.int32),
                })

    rare = documents.select(F.xxhash64("node").alias("id"), "text").mapInArrow(run, "shingle long, id long, share int").repartition("shingle").dropDuplicates(["shingle", "id"])
    having = Window.partitionBy("shingle")
    groups = rare.select(
        "id", "share", F.count("*").over(having).alias("size"), F.max("share").over(having).alias("most"), F.bit_xor(F.xxhash64("id")).over(having).alias("key"))
    groups = groups.where((F.col("size") > 1) & (F.col("most") >= 2 * least / (1 + least) * SHARES))
    return saved(spark, groups.groupBy("key", "id").agg(F.max("share").alias("share")), "near-rare")


def mixed_groups(spark: SparkSession, groups: DataFrame, texts: DataFrame, found: DataFrame) -> DataFrame:
    """Those of ``rare_groups`` whose texts aren't all in one class: key and node."""
    known = found.select(F.xxhash64("node").alias("id"), F.xxhash64("class").alias("class"))
    members = saved(spark, groups.join(known, "id", "left").select("key", "id", "share", F.coalesce("class", "id").alias("class")), "near-members")
    mixed = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    ids = saved(spark, members.join(mixed, "key", "left_semi").select("key", "id", "share"), "near-mixed")
    nodes = may_match(texts.select("node", F.xxhash64("node").alias("id")), ids, "id").distinct()
    return saved(spark, ids.join(nodes, "id").select("key", "node", "share"), "near-mixed")


def _node() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def near_duplicates(spark: SparkSession, documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and class_size.

    Documents are in one class if a chain of similar texts connects them; copies are always similar.
    A text without words has no near duplicates but its exact copies; a null text is an empty one.
    """
    found = text_classes(spark, documents, least)
    members = saved(spark, documents.select("doc_id", _node().alias("node")).join(found, "node", "left")
                    .select("doc_id", F.coalesce("class", "node").alias("class")), "near-members")
    named = members.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(named, "class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``documents`` with one text of each class, that with the smallest hash; its exact copies stay as they are."""
    dropped = saved(spark, text_classes(spark, documents, least).where("node != class").select("node"), "near-dropped")
    hashed = documents.select(_node().alias("node"), F.struct("*").alias("document"))
    kept = cannot_match(hashed, dropped, "node").unionByName(may_match(hashed, dropped, "node").join(dropped, "node", "left_anti"))
    return kept.select("document.*")
