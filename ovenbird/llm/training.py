"""Fit small classifiers on a bounded sample of labelled documents, in one task of the cluster."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_rows(documents: DataFrame, labels: DataFrame, label: str, most: int, most_bytes: int) -> DataFrame:
    """text and label of up to ``most`` documents, half of each label where there are enough.

    Reruns draw the same documents.  Those of more than ``most_bytes`` are left out.
    """
    drawn = [
        labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("label")).distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        for value in (0, 1)
    ]
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= most_bytes)
        .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "label")
    )


def fit_in_task(rows: DataFrame, fit: Callable[[list[str], list[int]], object]) -> object:
    """What ``fit`` makes of the texts and labels of ``rows``, which must fit into a task.

    Copies count once, and the order doesn't depend on partitions.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sorted({(text, label) for batch in batches for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist())})
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit([t for t, _ in seen], [y for _, y in seen]))], pa.binary())})

    found = rows.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit([], [])  # without rows there can be no task
