"""Toxicity by a support vector machine over a string kernel, which sees insults through gaps and insertions.

Two words are alike as far as they share subsequences of three characters, each weighing less the
wider it is spread.  A few words of toxic training documents are landmarks; the kernel to them, made
orthogonal (the Nyström method), gives every word a short vector on which a linear machine decides.
A logistic curve over a document's three worst words gives its probability.  Only documents have
labels, so the machine learns from words that are in toxic documents too often for chance, and from
the worst word of each toxic document, chosen anew after every fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenbird.llm.tokens import LOWER, WORD_BYTES, Words, blocks, find_words
from ovenbird.llm.training import fit_in_task, training_rows

DECAY = np.float32(0.6)
LONGEST = 24  # bytes of a word that are compared at once; a longer word is compared in overlapping pieces
TRAINING_ROWS = 4000  # labelled documents to learn from at most, half of them of each label where there are enough
TRAINING_BYTES = 20_000  # longer documents aren't drawn for training
CLEAN_WEIGHT = 2.0  # of a word of clean documents in fitting, next to the worst word of a toxic one
RIDGE = 0.3
LANDMARKS = 32
LANDMARK_BYTES = 12
CANDIDATES = 1000  # words among which landmarks are chosen
ALIKE = 0.4  # similarity from which a landmark serves for a word
CLEAN = -1.0  # decision values below, where the machine puts clean words, count as this
UNLIKE = -1.5  # decision value of a word that is like no landmark
WORST = 3  # words of a document that count
KNOWN_WORDS = 1_000_000  # a task remembers the scores of so many different words


def spelled_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words as a reader takes them: punctuation within a word and blanks in s p e l l e d words are left out."""
    letter = WORD_BYTES["alphanumeric"][data]
    keep = letter | ~WORD_BYTES["not_blank"][data]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    shorter = np.concatenate([[0], np.cumsum(keep)])
    data, offsets = np.where(letter[keep], LOWER[data[keep]], 32).astype(np.uint8), shorter[offsets]
    words = find_words(data, offsets, "not_blank")
    lone = words.end - words.start == 1
    joined = np.flatnonzero(lone[:-1] & lone[1:] & (np.diff(words.doc) == 0))
    if len(joined):
        keep = np.ones(len(data), bool)
        gaps = words.start[joined + 1] - words.end[joined]
        keep[np.repeat(words.end[joined], gaps) + np.arange(gaps.sum()) - np.repeat(np.cumsum(gaps) - gaps, gaps)] = False
        words = find_words(data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets], "not_blank")
    return words


def pieces(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen words as rows of up to ``LONGEST`` bytes, the length of each row, and the word that it is from.

    A row begins with 1 where a word begins, so that subsequences can be bound to the beginning, or else with 2.
    """
    length = (words.end - words.start)[which]
    step = LONGEST // 2
    count = np.maximum(1, -(-(length - step) // step))
    of = np.repeat(np.arange(len(which)), count)
    shift = (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * step
    start, left = words.start[which][of] + shift, np.minimum(length[of] - shift, LONGEST)
    place = np.minimum(start[:, None] + np.arange(LONGEST), max(0, len(words.data) - 1))
    rows = np.where(np.arange(LONGEST) < left[:, None], words.data[place], 0)
    return np.column_stack([np.where(shift > 0, 2, 1), rows]).astype(np.uint8), left + 1, of


def similarity(rows: np.ndarray, length: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Normalised gap-weighted kernel of order three between words and landmarks, both padded with zeros."""
    m, width = landmarks.shape
    gap = np.arange(width)[None, :] - np.arange(width)[:, None] - 1
    spread = np.where(gap >= 0, DECAY ** np.maximum(gap, 0), 0).astype(np.float32)
    same = ((np.arange(256)[:, None, None] == landmarks) & (landmarks > 0)).astype(np.float32) * DECAY**2
    result = np.zeros((len(rows), m), np.float32)
    least = own_kernel(np.arange(1, 6, dtype=np.uint8)[None])  # shorter words count as partly alike even to themselves
    own = np.maximum(own_kernel(landmarks), least)
    order = np.argsort(-length, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 1024)):
        one, two = np.zeros((2, len(part), m, width), np.float32)
        total = np.zeros((len(part), m), np.float32)
        for k in range(int(length[part[0]]) if len(part) else 0):
            n = int(np.searchsorted(-length[part], -k))  # rows with a byte at k come first
            here = same[rows[part[:n], k]]
            pair = here * (one[:n].reshape(-1, width) @ spread).reshape(n, m, width)
            total[:n] += np.einsum("nmw,nmw->nm", here, (two[:n].reshape(-1, width) @ spread).reshape(n, m, width))
            one[:n] *= DECAY
            one[:n] += here
            two[:n] *= DECAY
            two[:n] += pair
        result[part] = total / np.sqrt(np.maximum(own_kernel(rows[part]), least)[:, None] * own)
    return result


def own_kernel(rows: np.ndarray) -> np.ndarray:
    """The kernel of each word with itself."""
    width = rows.shape[1]
    gap = np.arange(width)[None, :] - np.arange(width)[:, None] - 1
    spread = np.where(gap >= 0, DECAY ** np.maximum(gap, 0), 0).astype(np.float32)
    total = np.zeros(len(rows), np.float32)
    one, two = np.zeros((2, *rows.shape), np.float32)
    for k in range(int((rows > 0).sum(1).max(initial=0))):
        here = ((rows == rows[:, k : k + 1]) & (rows > 0)) * DECAY**2
        total += np.einsum("nw,nw->n", here, two @ spread)
        pair = here * (one @ spread)
        one = one * DECAY + here
        two = two * DECAY + pair
    return total


@dataclass
class Machine:
    landmarks: np.ndarray
    weights: np.ndarray  # of the similarities to the landmarks
    curve: np.ndarray  # weights of the worst words' values, and a constant

    def decide(self, words: Words, which: np.ndarray) -> np.ndarray:
        """The decision value of the chosen words, higher for insults."""
        rows, length, of = pieces(words, which)
        values = similarity(rows, length, self.landmarks) @ self.weights + UNLIKE
        result = np.full(len(which), -np.inf, np.float32)
        np.maximum.at(result, of, values)
        return result

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return logistic(worst @ self.curve[:-1] + self.curve[-1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def worst_values(doc: np.ndarray, word: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
    """The highest values among each document's different words, in falling order, none above 1."""
    result = np.full((docs, WORST), CLEAN)
    high = np.flatnonzero(value > CLEAN)
    order = high[np.lexsort((word[high], -value[high], doc[high]))]
    doc, word, value = doc[order], word[order], value[order]
    new = np.ones(len(order), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])
    doc, value = doc[new], value[new]
    rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
    result[doc[rank < WORST], rank[rank < WORST]] = np.minimum(value[rank < WORST], 1)
    return result


def fit_squared_hinge(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method.

    Its bias is ``UNLIKE``, so words like no landmark are beyond the margin and only insults and their
    lookalikes shape the machine.
    """
    x = x.astype(np.float64)
    w = np.zeros(x.shape[1])
    for step in range(50):
        inside = y * (x @ w + UNLIKE) < 1
        a = x[inside] * importance[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(len(w)), a.T @ (y[inside] - UNLIKE))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new if step < 10 else (w + new) / 2
    return w


def fit_curve(worst: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve from the worst words' values to probabilities."""
    n1, n0 = label.sum(), (1 - label).sum()
    aim = np.where(label == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([worst, np.ones(len(worst))]), np.zeros(worst.shape[1] + 1)
    keep = np.diag([1e-3, *[0.05] * (len(w) - 2), 1e-3])  # one insult is enough: the others count if they must
    for _ in range(50):
        p = logistic(x @ w)
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (aim - p) - keep @ w)
    return w


def choose_landmarks(word: np.ndarray, doc: np.ndarray, toxic: np.ndarray, rows: np.ndarray, length: np.ndarray, most: int) -> np.ndarray:
    """Words that are in many toxic documents and few others.

    Each next one is like a word of the most toxic documents that have none like a landmark yet; once
    all have one, they are gone through again for other landmarks.
    """
    n = len(rows)
    worth = np.bincount(word[toxic[doc]], minlength=n) - 4.0 * np.bincount(word[~toxic[doc]], minlength=n)
    best = np.argsort(-worth, kind="stable")[:CANDIDATES]
    best = best[worth[best] > 0]
    if not len(best):
        return best
    place = np.full(n, -1)
    place[best] = np.arange(len(best))
    held = np.zeros((len(toxic), len(best)), np.float32)
    mine = toxic[doc] & (place[word] >= 0)
    held[doc[mine], place[word[mine]]] = 1
    alike = similarity(rows[best], length[best], rows[best])
    served = (held @ (alike > ALIKE).astype(np.float32) > 0).astype(np.float32)
    free, open_docs, chosen = np.ones(len(best), bool), np.ones(len(toxic), np.float32), []
    while len(chosen) < most and free.any():
        gain = np.where(free, open_docs @ served, -1)
        if gain.max() < 0.01 * toxic.sum() and not open_docs.all():
            open_docs[:] = 1
            continue
        chosen.append(int(gain.argmax()))
        open_docs[served[:, chosen[-1]] > 0] = 0
        free &= alike[:, chosen[-1]] < 0.9
    return best[chosen]


def fit(texts: list[str], labels: list[int], landmarks: int = LANDMARKS, rounds: int = 5) -> Machine | float:
    """Learn from labelled documents; without both labels, or any telling word, the share of label 1 is all there is."""
    toxic = np.array(labels, bool)
    parts = [(row, spelled_words(data, offsets)) for row, _, data, offsets in blocks(pa.array(texts, pa.string()))]
    hashes = np.concatenate([w.hash for _, w in parts] or [np.zeros(0, np.uint64)])
    share = float((toxic.sum() + 1) / (len(toxic) + 2))
    if toxic.all() or not toxic.any() or not len(hashes):
        return share
    docs = np.concatenate([w.doc + row for row, w in parts])
    known, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    pair = np.unique(np.column_stack([docs, word]), axis=0)
    docs, word = pair[:, 0], pair[:, 1]
    rows, length, of, begin = [], [], [], 0
    for _, w in parts:
        mine = np.flatnonzero((first >= begin) & (first < begin + len(w.hash)))
        r, n, o = pieces(w, first[mine] - begin)
        rows.append(r), length.append(n), of.append(mine[o])
        begin += len(w.hash)
    rows, length, of = map(np.concatenate, (rows, length, of))
    row_of = np.zeros(len(known), np.int64)
    row_of[of[::-1]] = np.arange(len(of))[::-1]
    begins = rows[row_of][:, :LANDMARK_BYTES], np.minimum(length[row_of], LANDMARK_BYTES)
    chosen = choose_landmarks(word, docs, toxic, *begins, landmarks)
    if not len(chosen):
        return share
    marks = begins[0][chosen]
    near = similarity(rows, length, marks)
    value, vector = np.linalg.eigh(similarity(marks, begins[1][chosen], marks).astype(np.float64))
    whiten = vector / np.sqrt(np.maximum(value, 1e-3)) @ vector.T
    x = near[row_of] @ whiten
    clean_words = np.unique(word[~toxic[docs]])
    in_toxic = np.bincount(word[toxic[docs]], minlength=len(known))
    by_chance = np.log(10 * len(known)) / -np.log(toxic.mean())  # a word in so many documents could be in toxic ones alone
    telling = np.flatnonzero(in_toxic - 4 * np.bincount(word[~toxic[docs]], minlength=len(known)) > by_chance)
    from_toxic = toxic[docs]
    tox_doc, tox_word = docs[from_toxic], word[from_toxic]
    start = np.flatnonzero(np.r_[True, np.diff(tox_doc) > 0])
    worth = near[row_of].max(1) - 2.0 * np.isin(np.arange(len(known)), clean_words)
    for _ in range(rounds):
        order = np.lexsort((-worth[tox_word], tox_doc))
        worst = tox_word[order][start]
        y = np.r_[np.ones(len(worst) + len(telling)), -np.ones(len(clean_words))]
        weight = np.r_[np.ones(len(worst)), in_toxic[telling] / 20, np.full(len(clean_words), CLEAN_WEIGHT)]
        w = fit_squared_hinge(x[np.r_[worst, telling, clean_words]], y, weight)
        worth = x @ w + UNLIKE
    curve = fit_curve(worst_values(docs, word, worth[word], len(toxic)), toxic.astype(float))
    return Machine(marks, (whiten @ w).astype(np.float32), curve)


class Scorer:
    """Scores documents in a task and remembers the words that it has seen."""

    def __init__(self, machine: Machine | float):
        self.machine, self.known, self.value = machine, np.zeros(0, np.uint64), np.zeros(0, np.float32)

    def __call__(self, column: pa.Array) -> np.ndarray:
        if not isinstance(self.machine, Machine):
            return np.full(len(column), self.machine)
        result = []
        for row, stop, data, offsets in blocks(column):
            words = spelled_words(data, offsets)
            result.append(worst_values(words.doc, words.hash, self.word_values(words), stop - row))
        return self.machine.probability(np.concatenate(result)) if result else np.zeros(0)

    def word_values(self, words: Words) -> np.ndarray:
        hashes, first, of = np.unique(words.hash, return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if len(self.known) + new.sum() > KNOWN_WORDS:
            self.known, self.value, new = self.known[:0], self.value[:0], np.ones(len(hashes), bool)
        known = np.concatenate([self.known, hashes[new]])
        value = np.concatenate([self.value, self.machine.decide(words, first[new])])
        order = np.argsort(known)
        self.known, self.value = known[order], value[order]
        return self.value[np.searchsorted(self.known, hashes)][of]


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Machine | float:
    """Learn from ``labels`` (doc_id, toxic), of which up to ``most`` rows are used."""
    return fit_in_task(training_rows(documents, labels, "toxic", most, TRAINING_BYTES), fit)


def score(documents: DataFrame, machine: Machine | float) -> DataFrame:
    """doc_id and the probability that the document is toxic; a null or empty text scores as one without insults."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scorer(batch["text"])})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double")


def reject(documents: DataFrame, machine: Machine | float, threshold: float = 0.7) -> DataFrame:
    """``documents`` whose probability is below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch["text"]) < threshold))

    return documents.mapInArrow(run, documents.schema)
