"""Document quality by a small convolutional network over bytes.

Learned filters run over the whole text.  Each keeps its strongest response in every one of the
overlapping chunks; the highest and the mean of these over all chunks go into one probability.  The
filters read bytes directly, so a filter is a table of weights by place and byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenbird.llm.tokens import blocks
from ovenbird.llm.training import fit_in_task, training_rows

WIDTH, FILTERS = 7, 16
STEP = 256  # a chunk is two steps long and begins every step
BLOCK_BYTES = 1 << 19
TRAINING_ROWS = 3000  # labelled documents to learn from at most, half of them of each label where there are enough
TRAINING_BYTES = 20_000  # longer documents aren't drawn for training
EPOCHS, BATCH, RATE = 10, 32, 0.01


class Network:
    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = draw.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32)

    def steps(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts in rows of ``STEP`` bytes and the first bytes of what follows, filled up with zeros; where each begins.

        An empty text is one row of zeros.
        """
        length = np.diff(offsets)
        count = np.maximum(1, -(-length // STEP))
        first = np.concatenate([[0], np.cumsum(count)])
        padded = np.zeros(first[-1] * STEP + WIDTH - 1, np.uint8)
        padded[np.arange(len(data)) + np.repeat(first[:-1] * STEP - offsets[:-1], length)] = data
        rows = np.lib.stride_tricks.sliding_window_view(padded, STEP + WIDTH - 1)[::STEP].copy()
        rows[first[1:] - 1, STEP:] = 0
        return rows, first

    def responses(self, rows: np.ndarray) -> np.ndarray:
        total = self.filters[0].take(rows[:, :STEP], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(rows[:, k : k + STEP], axis=0)
        return total

    def forward(self, strongest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of each text, the step that each chunk's response is from, and each chunk's text."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        following = np.minimum(np.arange(len(text)) + 1, len(text) - 1)
        following = np.where(text[following] == text, following, np.arange(len(text)))
        chunk = np.maximum(strongest, strongest[following])
        source = np.where(strongest >= strongest[following], np.arange(len(text))[:, None], following[:, None])
        features = np.hstack([np.maximum.reduceat(chunk, first[:-1]), np.add.reduceat(chunk, first[:-1]) / np.diff(first)[:, None]])
        return features, source, text

    def score(self, column: pa.Array) -> np.ndarray:
        result = []
        for _, _, data, offsets in blocks(column, BLOCK_BYTES):
            rows, first = self.steps(data, offsets)
            parts = [self.responses(rows[i : i + 2048]).max(1) for i in range(0, len(rows), 2048)]
            features, _, _ = self.forward(np.maximum(np.concatenate(parts) + self.bias, 0), first)
            result.append(logistic(features @ self.out[:-1] + self.out[-1]))
        return np.concatenate(result).astype(np.float64) if result else np.zeros(0)

    def gradients(self, rows: np.ndarray, first: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean logarithmic loss by filters, bias and output weights."""
        response = self.responses(rows)
        place = response.argmax(1)
        strongest = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0] + self.bias, 0)
        features, source, text = self.forward(strongest, first)
        error = ((logistic(features @ self.out[:-1] + self.out[-1]) - label) / len(label)).astype(np.float32)
        out = np.append(error @ features, error.sum())
        back = error[:, None] * self.out[:-1]
        chunk = np.take_along_axis(strongest, source, 0)
        highest = chunk >= features[text, :FILTERS]
        per_chunk = back[text, FILTERS:] / np.diff(first)[text, None] + back[text, :FILTERS] * highest / np.maximum(np.add.reduceat(highest, first[:-1]), 1)[text]
        per_chunk = per_chunk * (chunk > 0)
        filters = np.zeros_like(self.filters)
        kind = np.broadcast_to(np.arange(FILTERS), source.shape)
        at = place[source, kind]
        for k in range(WIDTH):
            np.add.at(filters[k], (rows[source, at + k], kind), per_chunk)
        return [filters, per_chunk.sum(0), out]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: list[int]) -> Network:
    """Train with Adam; the order of the documents is fixed.  Without documents every text is as likely good as not."""
    network, draw = Network(), np.random.default_rng(1)
    if not texts:
        network.out = np.zeros_like(network.out)
    label = np.array(labels, np.float32)
    first_moment, second_moment, step = [0.0] * 3, [0.0] * 3, 0
    for epoch in range(EPOCHS if len(texts) else 0):
        order = draw.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            mine = order[i : i + BATCH]
            raw = [texts[k].encode() for k in mine]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in raw])])
            grads = network.gradients(*network.steps(np.frombuffer(b"".join(raw), np.uint8), offsets), label[mine])
            step += 1
            for k, (weights, grad) in enumerate(zip((network.filters, network.bias, network.out), grads)):
                first_moment[k] = 0.9 * first_moment[k] + 0.1 * grad
                second_moment[k] = 0.99 * second_moment[k] + 0.01 * grad**2
                rate = RATE * (1 - epoch / EPOCHS)
                weights -= (rate * first_moment[k] / (1 - 0.9**step) / (np.sqrt(second_moment[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Network:
    """Learn from ``labels`` (doc_id, quality), of which up to ``most`` rows are used; without any, scores mean nothing."""
    return fit_in_task(training_rows(documents, labels, "quality", most, TRAINING_BYTES), fit)


def score(documents: DataFrame, network: Network) -> DataFrame:
    """doc_id and the probability that the document is good; a null text is an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": shared.value.score(batch["text"])})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double")
