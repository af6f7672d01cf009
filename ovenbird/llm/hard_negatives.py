"""Mine hard negatives for training embeddings: rows of other labels that score nearly as high as a positive.

Anchors meet all rows in blocks, one matrix product for each pair of blocks, and only rows that can still be
among the first of a block are passed on.  These are shuffled by anchor and sorted by falling score, so one pass over
each partition finds the results: a positive opens a window of scores, and negatives that follow fill it.
No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.storage import saved

SCALE = 256  # components are multiplied by this and rounded down, so that scores are exact integers
POSITIVES = 5  # of each anchor
NEGATIVES = 3  # of each positive
WINDOW = (50, 95)  # percent of the positive's score that a negative's must have
BLOCK = 1 << 14  # rows, and anchors, that meet in one task
AT_ONCE = 1 << 22  # scores that a task works out at once


def usable(vectors: DataFrame, id: str, vector: str, label: str) -> DataFrame:
    """id, label and vector of the rows that take part: those with a label and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled vectors as rows of ``width`` whole numbers; shorter vectors end with zeros."""
    lists = vectors.combine_chunks()
    length = lists.value_lengths().to_numpy(zero_copy_only=False)
    result = np.zeros((len(lists), width))
    result[np.arange(width) < length[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False))
    return result


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place in the block and its scores with all rows."""
    width = max((t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for t in (anchors, rows)), default=0)
    left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width).T
    step = max(1, AT_ONCE // max(1, len(rows)))
    for begin in range(0, len(left), step):
        for i, scores in enumerate(left[begin : begin + step] @ right, begin):
            yield i, scores


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of the places ``among`` by falling score, then by id."""
    if len(among) > n:
        least = np.partition(scores[among], len(among) - n)[len(among) - n]
        among = among[scores[among] >= least]
    return among[np.lexsort((ids[among], -scores[among]))][:n]


def _labels(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal where the labels are."""
    both = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks], pa.string()).combine_chunks().dictionary_encode()
    codes = both.indices.to_numpy(zero_copy_only=False)
    return codes[: len(anchors)], codes[len(anchors) :]


def _block_result(anchors: pa.Table, found: list[tuple[int, np.ndarray, np.ndarray]], ids: np.ndarray) -> pa.Table:
    at = np.repeat([i for i, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64) if found else np.zeros(0, np.int64)
    which = np.concatenate([x for _, x, _ in found]) if found else at
    score = np.concatenate([s for _, _, s in found]) if found else at
    return pa.table({"anchor_id": anchors["id"].to_numpy()[at], "score": score.astype(np.int64), "id": ids[which]})


def _block_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The first rows of each anchor's label in a block."""
    own, labels = _labels(anchors, rows)
    ids, anchor_ids, found = rows["id"].to_numpy(), anchors["id"].to_numpy(), []
    for i, scores in _scores(anchors, rows):
        best = _first(scores, ids, np.flatnonzero((labels == own[i]) & (ids != anchor_ids[i])), POSITIVES)
        found.append((i, best, scores[best]))
    return _block_result(anchors, found, ids)


def _block_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The first rows of other labels in a block within the window of each of an anchor's positive scores."""
    own, labels = _labels(anchors, rows)
    ids, positives, found = rows["id"].to_numpy(), anchors["positives"].to_pylist(), []
    for i, scores in _scores(anchors, rows):
        wanted = np.array(positives[i])
        near = np.flatnonzero((labels != own[i]) & (100 * scores >= WINDOW[0] * wanted.min()) & (100 * scores <= WINDOW[1] * wanted.max()))
        percent = 100 * scores[near]
        best = [_first(scores, ids, near[(percent >= WINDOW[0] * p) & (percent <= WINDOW[1] * p)], NEGATIVES) for p in np.unique(wanted)]
        best = np.unique(np.concatenate(best))
        found.append((i, best, scores[best]))
    return _block_result(anchors, found, ids)


def _meet(anchors: DataFrame, rows: DataFrame, found: Callable[[pa.Table, pa.Table], pa.Table], anchor_blocks: int, row_blocks: int) -> DataFrame:
    """What ``found`` makes of every block of anchors with every block of rows: anchor_id, score and id."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    keys = ("anchor_block", "row_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(found, "anchor_id long, score long, id long")


def _sorted_by_anchor(pairs: DataFrame) -> DataFrame:
    """The secondary sort: an anchor's rows follow each other by falling score, positives first among equal scores, then by id."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")


def _open_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results from rows in the order of ``_sorted_by_anchor``; only the current anchor's positives are remembered."""
    anchor, windows = None, []
    for batch in batches:
        result = []
        for anchor_id, score, id, positive in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "id", "positive"))):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if positive:
                windows.append([id, score, 0])
                continue
            for window in windows:
                if window[2] < NEGATIVES and WINDOW[0] * window[1] <= 100 * score <= WINDOW[1] * window[1]:
                    window[2] += 1
                    result.append((anchor_id, window[0], window[2], id, window[1], score))
        names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        columns = zip(*result) if result else [()] * len(names)
        yield pa.record_batch({n: pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)})


def mine(
    spark: SparkSession, vectors: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = BLOCK
) -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product with the anchor.  Of each anchor (a row for which ``is_anchor`` holds), the first
    ``POSITIVES`` other rows of its label are its positives, and each of those gets the first ``NEGATIVES`` rows of other
    labels with a score in its ``WINDOW``; equal scores go by id.  There are fewer where there aren't so many.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no part.  Shorter vectors count as if they
    ended with zeros.  Rows that repeat an id are rows of their own, but one anchor, and never their own positives.
    Scores are exact below 2**53.
    """
    rows = usable(vectors, id, vector, label).where("id IS NOT NULL")
    anchors = usable(vectors.where(is_anchor), id, vector, label).where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = saved(spark, anchors.select("id", "row.*"), "negative-anchors")
    blocks = ceil(max(1, anchors.count()) / block), ceil(max(1, vectors.count()) / block)

    first = _meet(anchors, rows, _block_positives, *blocks).withColumn("positive", F.lit(True))
    positives = saved(spark, _sorted_by_anchor(first).mapInArrow(_first_positives, first.schema), "negative-positives")
    scores = positives.groupBy("anchor_id").agg(F.collect_set("score").alias("positives")).withColumnRenamed("anchor_id", "id")
    negatives = _meet(anchors.join(scores, "id"), rows, _block_negatives, *blocks).withColumn("positive", F.lit(False))
    return _sorted_by_anchor(positives.unionByName(negatives)).mapInArrow(
        _open_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _first_positives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first ``POSITIVES`` rows of each anchor, from rows in the order of ``_sorted_by_anchor``."""
    anchor, n = None, 0
    for batch in batches:
        keep = []
        for anchor_id in batch["anchor_id"].to_pylist():
            anchor, n = anchor_id, n + 1 if anchor_id == anchor else 1
            keep.append(n <= POSITIVES)
        yield batch.filter(pa.array(keep, pa.bool_()))
