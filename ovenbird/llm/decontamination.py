"""Find benchmark passages in documents and take them, or the documents, out.

Benchmark texts are cut into windows of consecutive words.  Their hashes go to every task, which looks
up all windows of its documents at once and compares the words themselves where a hash is found.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.tokens import Words, blocks, find_words, text_bytes, windows

WINDOW_WORDS = 10
MOST_BENCHMARK_BYTES = 64 << 20

SCAN_SCHEMA = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


class WindowIndex:
    """Windows of all benchmark items; an item of fewer words than a window is one window.

    An item without words has none.  Items are told apart by item_id; a null one is never listed.
    """

    def __init__(self, item_ids: list, texts: list[str | None], size: int = WINDOW_WORDS):
        self.items: dict[tuple[int, int], set] = defaultdict(set)  # by length and hash
        self.words: dict[tuple[int, int], list[bytes]] = {}
        words = find_words(*text_bytes(pa.array(texts, pa.string())), "alphanumeric")
        lengths = np.diff(words.first)
        for n in np.unique(np.minimum(lengths, size)):
            if n:
                at, hashes = windows(words, int(n))
                doc = words.doc[at]
                for i, h, d in zip(at, hashes, doc):
                    if min(lengths[d], size) == n:
                        self.items[int(n), int(h)].add(item_ids[d])
                        self.words[int(n), int(h)] = [words.text(k) for k in range(i, i + n)]
        self.hashes = {n: np.array(sorted(h for m, h in self.items if m == n), np.uint64) for n in {n for n, _ in self.items}}

    def find(self, words: Words) -> tuple[np.ndarray, dict[int, set]]:
        """Which words lie in an occurring window, and the items found in each document."""
        edges = np.zeros(len(words.hash) + 1, np.int64)
        found: dict[int, set] = defaultdict(set)
        for n, known in self.hashes.items():
            at, hashes = windows(words, n)
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            at, hashes = at[hit], hashes[hit]
            docs = np.searchsorted(words.first, at, "right") - 1
            for i, h, d in zip(at.tolist(), hashes.tolist(), docs.tolist()):
                if all(words.text(i + k) == w for k, w in enumerate(self.words[n, h])):
                    edges[i] += 1
                    edges[i + n] -= 1
                    found[d] |= self.items[n, h]
        return np.cumsum(edges)[:-1] > 0, found


def window_index(benchmark: DataFrame, size: int = WINDOW_WORDS) -> WindowIndex:
    """The index of a benchmark table (item_id, text), which may hold ``MOST_BENCHMARK_BYTES`` of text at most."""
    held = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if held > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {held} bytes of text; scan for it in parts of {MOST_BENCHMARK_BYTES} at most")
    rows = benchmark.select("item_id", "text").distinct().collect()
    return WindowIndex([r.item_id for r in rows], [r.text for r in rows], size)


def scan(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, words, words within benchmark windows, items found and their digest.

    Words are runs of ASCII letters and digits and other non-ASCII characters, in lower case.  A null
    or empty text has none and is clean; so is everything if the benchmark is empty.
    """
    index = documents.sparkSession.sparkContext.broadcast(window_index(benchmark, size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in blocks(batch["text"]):
                words = find_words(data, offsets, "alphanumeric")
                hit, found = index.value.find(words)
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
                ids = [sorted(str(x) for x in found.get(d, ()) if x is not None) for d in range(stop - row)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][row:stop], "n_words": np.diff(words.first), "n_hit": n_hit,
                    "n_items": pa.array([len(x) for x in ids], pa.int64()),
                    "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in ids],
                    "contaminated": n_hit > 0,
                })

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, {SCAN_SCHEMA}")


def without_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given byte spans."""
    raw, kept, last = text.encode(), [], 0
    for start, end in spans:
        kept.append(raw[last:start])
        last = end
    return b"".join([*kept, raw[last:]]).decode()


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents", size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark window, or without the passages themselves (``remove="spans"``)."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be documents or spans, not {remove}")
    index = documents.sparkSession.sparkContext.broadcast(window_index(benchmark, size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            for row, stop, data, offsets in blocks(batch["text"]):
                part = batch.slice(row, stop - row)
                words = find_words(data, offsets, "alphanumeric")
                hit, found = index.value.find(words)
                if remove == "documents":
                    yield part.filter(pa.array([d not in found for d in range(stop - row)]))
                elif found:
                    texts = part["text"].to_pylist()
                    for d in found:
                        own = np.arange(words.first[d], words.first[d + 1])
                        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[own], [0]]).astype(np.int8)))
                        spans = [(int(words.start[own[a]] - offsets[d]), int(words.end[own[b - 1]] - offsets[d])) for a, b in edge.reshape(-1, 2)]
                        texts[d] = without_passages(texts[d], spans)
                    yield part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))
                else:
                    yield part

    return documents.mapInArrow(run, documents.schema)
