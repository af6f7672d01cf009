"""Score texts with a back-off model of word pairs.

Counts of words and word pairs are discounted as Good and Turing estimated, and what that frees after a
word is shared out among the words never seen after it, in proportion to their own probability
(Katz).

There are nearly as many word pairs as words, so they are never rows of their own in a shuffle.  Each task
knows the frequent words by rank and packs the pairs of its texts into a few compressed records, one for each group of
pairs that are counted together.  Rare words stand for themselves, and what they need beyond their group comes by joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ovenbird.llm.storage import saved
from ovenbird.llm.tokens import blocks, find_words, mix

END = 1 << 62  # stands after each text, and so before the next
RELIABLE = 5  # higher counts aren't discounted
FREQUENT = 1 << 20  # most words that each task knows by rank
PACKED = 1 << 19  # word pairs that a task holds before it packs them
GROUP = 1 << 20  # about as many word pairs are counted together

PAIRS = {"row": np.int64, "training": np.bool_, "times": np.uint32, "before": np.uint64, "word": np.uint64}
COUNTED = PAIRS | {"seen": np.int64, "first": np.bool_, "n_rare": np.int64}  # count of the pair, whether it's the pair's first entry, count of a rare word

SUMS = dict.fromkeys(("row", "n_tokens", "n_known", "base_score", "score"), np.int64)  # of a text's pairs in one group, scores in steps of ``STEP``
STEP = 2.0**-30  # whole steps take less room than fractions, and their sum doesn't depend on the order


def pack(columns: dict[str, np.ndarray]) -> bytes:
    """Columns of equal length, compressed with the first bytes of all values together, then the second ones, and so on.

    Rows, which mostly repeat, are kept as steps from one to the next.
    """
    columns = columns | {"row": np.diff(columns["row"], prepend=0)}
    planes = (np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns.values())
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpack(data: bytes, n: int, fields: dict[str, type]) -> dict[str, np.ndarray]:
    widths = [np.dtype(kind).itemsize for kind in fields.values()]
    planes = np.frombuffer(pa.decompress(data, n * sum(widths), "zstd", asbytes=True), np.uint8).reshape(-1, n)
    parts = np.split(planes, np.cumsum(widths)[:-1])
    columns = {name: np.ascontiguousarray(part.T).view(kind).ravel() for (name, kind), part in zip(fields.items(), parts)}
    return columns | {"row": np.cumsum(columns["row"])}


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each pair.  Ranks are small numbers, so both are mixed, each in its own way."""
    return mix(mix(before + np.uint64(1 << 40)) + mix(word + np.uint64(1 << 41)))


@dataclass
class Vocabulary:
    """The frequent words in order of rank: their hashes and how often the training texts have them."""

    hashes: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> Vocabulary:
        """The most frequent of ``words``, at most ``FREQUENT``."""
        level = F.floor(16 * F.log2("total"))
        least, room = None, FREQUENT
        for found in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):
            room -= found["count"]
            if room < 0:
                break
            least = found.level
        rows = words.where(level >= F.lit(least)).select("word", "n", "total").toArrow()
        word, n, total = (rows[name].to_numpy() for name in rows.column_names)
        order = np.lexsort((word, -total))
        return cls(word[order].view(np.uint64), n[order])

    @cached_property
    def _by_hash(self) -> np.ndarray:
        return np.argsort(self.hashes)

    @cached_property
    def _sorted(self) -> np.ndarray:
        return self.hashes[self._by_hash]

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks of frequent words; rare ones keep their hash."""
        if not len(self.hashes):
            return hashes
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self.hashes) - 1)
        return np.where(self._sorted[at] == hashes, self._by_hash[at].astype(np.uint64), hashes)

    def look_up(self, codes: np.ndarray, values: np.ndarray, rare: np.ndarray | float) -> np.ndarray:
        """``values`` of frequent words by their rank, and ``rare`` for the others."""
        if not len(values):
            return np.broadcast_to(rare, len(codes))
        return np.where(codes < len(values), values[np.minimum(codes, len(values) - 1).astype(np.int64)], rare)

    def hashes_of(self, codes: np.ndarray) -> np.ndarray:
        return self.look_up(codes, self.hashes, codes).view(np.int64)


@dataclass
class TextPairs:
    """Word pairs of texts, each with its count in the training texts."""

    words: DataFrame  # word, n (in training texts) and total (in all)
    vocabulary: Broadcast
    records: DataFrame  # texts (row, doc_id and training of each), or chunk (the first row of texts packed together), size and pairs, packed as ``COUNTED``

    def unpacked(self) -> DataFrame:
        """Each pair of the training texts once: before, word, n and n_word."""
        known = self.vocabulary

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pairs in _records(batches):
                one = {name: column[pairs["first"]] for name, column in pairs.items()}
                yield pa.record_batch({
                    "before": known.value.hashes_of(one["before"]), "word": known.value.hashes_of(one["word"]), "n": one["seen"],
                    "n_word": known.value.look_up(one["word"], known.value.n, one["n_rare"]),
                })

        return self.records.where("size > 0").select("size", "pairs").mapInArrow(run, "before long, word long, n long, n_word long")


def _records(batches: Iterable[pa.RecordBatch], fields: dict[str, type] = COUNTED) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for size, pairs in zip(batch["size"], batch["pairs"]):
            yield unpack(pairs.as_py(), size.as_py(), fields)


def count_words(documents: DataFrame) -> DataFrame:
    """word (its hash), n (in training texts) and total (in all), with the ends of texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in blocks(batch["text"]):
                words = find_words(data, offsets, "not_blank")
                training = batch["training"].slice(row, stop - row).to_numpy(zero_copy_only=False).astype(bool)
                word, at, total = np.unique(np.append(words.hash, np.full(stop - row, END, np.uint64)), return_inverse=True, return_counts=True)
                n = np.bincount(at, np.append(training[words.doc], training), len(word))
                yield pa.record_batch({"word": word.view(np.int64), "n": n.astype(np.int64), "total": total})

    found = documents.select("text", "training").mapInArrow(run, "word long, n long, total long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def text_pairs(documents: DataFrame) -> TextPairs:
    """How often each word follows another in each text, the end of the text counted as a word.

    ``documents`` has row, doc_id, text and training.  Words are in lower case, and a null or empty text has only its end.
    """
    spark = documents.sparkSession
    words = saved(spark, count_words(documents), "model-word-counts")
    known = spark.sparkContext.broadcast(Vocabulary.of(words))
    groups = 1 + (words.agg(F.sum("total")).first()[0] or 0) // GROUP
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    texts = f"texts array<struct<row: bigint, doc_id: {doc_id}, training: boolean>>"

    def group_of(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Pairs with a rare second word by that word, others by the first, which is split if it is very frequent."""
        parts = (1 + (known.value.look_up(before, known.value.n, 0) >> 16)).astype(np.uint64)
        rare = word >= len(known.value.n)
        return mix(np.where(rare, word, mix(before + np.uint64(1)) + mix(word) % parts)) % np.uint64(groups)

    def packed(parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs = {name: np.concatenate([part[name] for part in parts]) for name in PAIRS}
        group = group_of(pairs["before"], pairs["word"])
        order = np.argsort(group, kind="stable")
        found, first = np.unique(group[order], return_index=True)
        for number, at in zip(found, np.split(order, first[1:])):
            yield record(int(number), int(pairs["row"][0]), len(at), pack({name: column[at] for name, column in pairs.items()}))

    def record(group: int, chunk: int, size: int = 0, pairs: bytes = b"", texts: pa.Array | None = None) -> pa.RecordBatch:
        lists = pa.nulls(1, pa.list_(text_type)) if texts is None else pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
        numbers = {name: pa.array([value], pa.int64()) for name, value in (("group", group), ("chunk", chunk), ("size", size))}
        return pa.record_batch(numbers | {"pairs": pa.array([pairs], pa.binary()), "texts": lists})

    text_type = pa.struct([("row", pa.int64()), ("doc_id", to_arrow_type(documents.schema["doc_id"].dataType)), ("training", pa.bool_())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            rows = batch["row"].to_numpy()
            if len(rows):
                columns = [batch[field.name].cast(field.type) for field in text_type]
                yield record(int(rows[0]) % groups, int(rows[0]), texts=pa.StructArray.from_arrays(columns, fields=list(text_type)))
            for row, stop, data, offsets in blocks(batch["text"]):
                found = find_words(data, offsets, "not_blank")
                docs = stop - row
                word = np.full(len(found.hash) + docs, END, np.uint64)
                word[np.arange(len(found.hash)) + found.doc] = found.hash
                word = known.value.codes(word)
                doc = np.repeat(np.arange(docs), np.diff(found.first) + 1)
                before = np.roll(word, 1)  # the end of a text stands before the next one
                _, first, times = np.unique(pair_keys(before, word) + mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
                order = np.argsort(first)
                first, times = first[order], times[order]
                source = doc[first] + row
                training = batch["training"].to_numpy(zero_copy_only=False).astype(bool)
                parts.append({"row": rows[source], "training": training[source], "times": times.astype(np.uint32), "before": before[first], "word": word[first]})
                size += len(first)
                if size >= PACKED:
                    yield from packed(parts)
                    parts, size = [], 0
        if parts:
            yield from packed(parts)

    def count(group: pa.Table) -> pa.Table:
        """Add the counts.  Records are unpacked one at a time, since a frequent pair has an entry for each text."""
        rare = len(known.value.n)

        def entries() -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
            for size, data in zip(group["size"], group["pairs"]):
                pairs = unpack(data.as_py(), size.as_py(), PAIRS) if size.as_py() else {name: np.zeros(0, kind) for name, kind in PAIRS.items()}
                yield pairs, pair_keys(pairs["before"], pairs["word"])

        pair_counts, word_counts = Counts(), Counts()
        for pairs, key in entries():
            own = pairs["training"]
            pair_counts.add(key[own], pairs["times"][own])
            own = own & (pairs["word"] >= rare)
            word_counts.add(pairs["word"][own], pairs["times"][own])
        pair_counts.close()
        word_counts.close()
        result, met = [], np.zeros(len(pair_counts.keys) + 1, bool)
        for pairs, key in entries():
            at, seen = pair_counts.find(key)
            first = np.zeros(len(key), bool)
            first[np.unique(at, return_index=True)[1]] = True
            first &= (seen > 0) & ~met[at]
            met[at] = True
            n_rare = np.where(pairs["word"] >= rare, word_counts.find(pairs["word"])[1], 0)
            result.append(pack(pairs | {"seen": seen, "first": first, "n_rare": n_rare}) if len(key) else b"")
        return pa.table({"chunk": group["chunk"], "size": group["size"], "pairs": pa.array(result, pa.binary()), "texts": group["texts"]})

    records = documents.select("row", "doc_id", "text", "training").mapInArrow(run, f"group long, chunk long, size long, pairs binary, {texts}")
    counted = records.groupBy("group").applyInArrow(count, f"chunk long, size long, pairs binary, {texts}")
    return TextPairs(words, known, saved(spark, counted, "model-text-pairs"))


class Counts:
    """Sums by key, gathered part by part."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        found, at = np.unique(keys, return_inverse=True)
        self.parts.append((found, np.bincount(at, n, len(found)).astype(np.int64)))

    def close(self) -> None:
        self.keys, at = np.unique(np.concatenate([keys for keys, _ in self.parts]), return_inverse=True)
        self.n = np.append(np.bincount(at, np.concatenate([n for _, n in self.parts]), len(self.keys)).astype(np.int64), 0)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``keys`` and their sums; those without one share the last place."""
        at = np.searchsorted(self.keys, keys)
        if len(self.keys):
            at = np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == keys, at, len(self.keys))
        return at, self.n[at]


@dataclass
class Discounts:
    """Factors for counts of 1 to ``RELIABLE``, such that an event seen so often gets its Good-Turing estimate."""

    factors: list[float]

    @classmethod
    def of(cls, counts: DataFrame) -> Discounts:
        """From a table of counts n.  Where the counts of counts allow no estimate, half an event is taken off."""
        found = {r.n: r["count"] for r in counts.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()}
        beyond = (RELIABLE + 1) * found.get(RELIABLE + 1, 0) / max(1, found.get(1, 0))
        factors = []
        for n in range(1, RELIABLE + 1):
            estimate = (n + 1) * found.get(n + 1, 0) / (n * found[n]) if found.get(n) else 0.0
            factor = (estimate - beyond) / (1 - beyond) if beyond < 1 else 0.0
            factors.append(factor if 0 < factor < 1 else 1 - 0.5 / n)
        return cls(factors)

    def __call__(self, n: Column) -> Column:
        """The discounted count."""
        return n * F.when(n > RELIABLE, 1.0).otherwise(F.element_at(F.array(*map(F.lit, self.factors)), F.least(n, F.lit(RELIABLE)).cast("int")))

    def of_array(self, n: np.ndarray) -> np.ndarray:
        return n * np.array([0.0, *self.factors, 1.0])[np.minimum(n, RELIABLE + 1)]


@dataclass
class Model:
    words: DataFrame  # word, n and p, the probability of the word by itself
    pairs: DataFrame  # before, word, n (of the word), p_after (of the word after the other)
    weights: DataFrame  # before, weight, by which p is multiplied for words never seen after it, and share, by which discounted counts are for the others
    tokens: int
    unseen: float  # probability of all words not in ``words``, which count as one
    scale: float  # p of a word for each event of its discounted count
    word_discounts: Discounts
    pair_discounts: Discounts


def learn(spark: SparkSession, pairs: TextPairs) -> Model:
    """Tables of the model from the word pairs of the training texts."""
    words = pairs.words.where("n > 0").select("word", "n")
    tokens = words.agg(F.sum("n")).first()[0] or 0
    of_words = Discounts.of(words)
    scale = 1 / max(tokens, 1)
    unseen = 1 - (words.agg(F.sum(of_words(F.col("n")) * scale)).first()[0] or 0)
    if tokens and unseen < 1e-12:  # every word is frequent: an unseen one counts as half an event
        scale, unseen = 1 / (tokens + 0.5), 0.5 / (tokens + 0.5)
    seen = pairs.unpacked()
    of_pairs = Discounts.of(seen)
    left = seen.groupBy("before").agg(
        F.sum("n").alias("n_before"), F.sum(of_pairs(F.col("n"))).alias("kept"), (1 - F.sum(of_words(F.col("n_word")) * scale)).alias("open"),
    ).withColumn("free", 1 - F.col("kept") / F.col("n_before"))
    # after a word all of whose pairs are frequent, unseen words get half an event, taken from the others
    spare = F.when(F.col("free") < 1e-9, 0.5 / (F.col("n_before") + 0.5)).otherwise(F.col("free"))
    weights = saved(spark, left.select(
        "before", (spare / F.greatest("open", F.lit(1e-12))).alias("weight"),
        ((1 - spare) / (1 - F.least("free", F.lit(1 - 1e-12))) / F.col("n_before")).alias("share")), "model-weights")
    after = seen.join(weights, "before").select("before", "word", F.col("n_word").alias("n"), (of_pairs(F.col("n")) * F.col("share")).alias("p_after"))
    return Model(words.withColumn("p", of_words(F.col("n")) * scale), after, weights, tokens, unseen, scale, of_words, of_pairs)


def score(spark: SparkSession, documents: DataFrame, training: Column) -> DataFrame:
    """One row per document, scored by a model of those for which ``training`` holds.

    Returns doc_id, training, n_tokens, n_known (tokens that the training texts have), train_tokens, base_score
    (by single words, one added to each count) and score (by the model), both as log10 of the
    probability of the text.  All words that no training text has count as one.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    pairs = text_pairs(texts)
    model = learn(spark, pairs)
    share = float(model.tokens + model.words.count() + 1)
    known = pairs.vocabulary
    ranked = spark.sparkContext.broadcast(_of_frequent(known, model.weights))
    scale, unseen, of_words, of_pairs = model.scale, model.unseen, model.word_discounts, model.pair_discounts

    def summed(found: dict[str, np.ndarray], after_rare: bool) -> dict[str, np.ndarray]:
        """Sums of each text's pairs after frequent words, or each pair after a rare one, without what depends on the rare word."""
        chosen = (found["before"] >= len(known.value.n)) == after_rare
        found = {name: column[chosen] for name, column in found.items()}
        times, seen, before = found["times"].astype(np.int64), found["seen"] > 0, found["before"]
        n = known.value.look_up(found["word"], known.value.n, found["n_rare"]).astype(np.int64)
        p = np.log10(np.where(seen, of_pairs.of_array(found["seen"]), np.where(n > 0, of_words.of_array(n) * scale, unseen)))
        base = np.log10((n + 1) / share)
        if after_rare:
            return {"row": found["row"], "n_tokens": times, "n_known": times * (n > 0), "base_score": times * base, "score": times * p,
                    "before": known.value.hashes_of(before), "seen": seen}
        p = p + np.where(seen, *(known.value.look_up(before, logs, 0.0) for logs in ranked.value))
        text, at = np.unique(found["row"], return_inverse=True)
        values = {"n_tokens": times, "n_known": times * (n > 0), "base_score": times * base / STEP, "score": times * p / STEP}
        return {"row": text} | {name: np.rint(np.bincount(at, value, len(text))).astype(np.int64) for name, value in values.items()}

    def after_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found in zip(batch["chunk"], _records([batch])):
                sums = summed(found, False)
                if len(sums["row"]):
                    numbers = {"chunk": pa.array([chunk.as_py()], pa.int64()), "size": pa.array([len(sums["row"])], pa.int64())}
                    yield pa.record_batch(numbers | {"pairs": pa.array([pack(sums)], pa.binary())})

    def total(chunk: pa.Table) -> pa.Table:
        parts = list(_records(chunk.to_batches(), SUMS))
        text, at = np.unique(np.concatenate([part["row"] for part in parts]), return_inverse=True)
        sums = {name: np.zeros(len(text), np.int64) for name in SUMS if name != "row"}
        for name, column in sums.items():
            np.add.at(column, at, np.concatenate([part[name] for part in parts]))
        return pa.table({"row": text} | sums | {name: sums[name] * STEP for name in ("base_score", "score")})

    def after_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _records(batches):
            yield pa.record_batch(summed(found, True))

    schema = "row long, n_tokens long, n_known long, base_score double, score double"
    packed = pairs.records.where("size > 0").select("chunk", "size", "pairs")
    frequent = packed.mapInArrow(after_frequent, "chunk long, size long, pairs binary").groupBy("chunk").applyInArrow(total, schema)
    rare = packed.mapInArrow(after_rare, schema + ", before long, seen boolean")
    first = F.coalesce(F.log10(F.when(F.col("seen"), F.col("share")).otherwise(F.col("weight"))), F.lit(0.0))
    rare = rare.join(model.weights, "before", "left").withColumn("score", F.col("score") + F.col("n_tokens") * first)
    columns = ["n_tokens", "n_known", "base_score", "score"]
    scores = frequent.unionByName(rare.select("row", *columns)).groupBy("row").agg(*(F.sum(name).alias(name) for name in columns))
    return pairs.records.select(F.inline("texts")).join(scores, "row").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _of_frequent(vocabulary: Broadcast, weights: DataFrame) -> np.ndarray:
    """log10 of share and weight after each frequent word, in order of rank; 0 where no training text has the word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = vocabulary.value.codes(batch["before"].to_numpy().view(np.uint64))
            batch = batch.set_column(0, "rank", pa.array(rank.view(np.int64)))
            yield batch.filter(pa.array(rank < len(vocabulary.value.n)))

    rows = weights.select("before", "share", "weight").mapInArrow(run, "rank long, share double, weight double").toArrow()
    result = np.zeros((2, len(vocabulary.value.n)))
    result[:, rows["rank"].to_numpy()] = np.log10([rows["share"].to_numpy(), rows["weight"].to_numpy()])
    return result
