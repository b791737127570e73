"""Fitting classifiers on bounded samples."""

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm.tasks import (
    Batches,
    map_batches,
    sanitized_text,
    release_unused_memory,
)
from tallylog.scratch import materialize, scratch_scope

MAX_LABELS = 1000

Model = TypeVar("Model")


def fit_on_sample(
    train: Callable[[pa.Array, list], Model],
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
) -> Model:
    """What ``train(texts, labels)`` makes of a `labelled_sample`.

    It runs in a task, where memory is budgeted for Python, and only the model comes back.
    """

    def fit(batches: Batches) -> Batches:
        sample = pa.Table.from_batches(batches)
        model = train(sample["text"].combine_chunks(), sample["label"].to_pylist())
        release_unused_memory()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    with scratch_scope():
        sample = labelled_sample(docs, labels, max_rows, max_bytes)
        fitted = map_batches(sample.coalesce(1), fit, "model binary").collect()
    return (
        pickle.loads(fitted[0].model)
        if fitted
        else train(pa.array([], pa.string()), [])
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """``(label, text)`` of at most ``max_rows`` documents with at most ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label``. Each label gets an equal share of the rows, chosen by
    a hash of the id, so the sample doesn't depend on how the data is split. If the texts are too
    large together, the longest are left out. So are nulls, empty texts and repeats.
    """
    texts = docs.select("doc_id", sanitized_text())
    present = (
        labels.select("doc_id", "label").dropna().join(texts, "doc_id", "left_semi")
    )
    # At most max_rows ids, so the corpus is filtered where it lies.
    chosen = F.broadcast(_stratified_sample(present, max_rows))
    found = materialize(texts.join(chosen, "doc_id").select("label", "text"))
    sample = found.filter(F.col("text") != "").distinct()
    size = F.octet_length("text")
    sizes = (
        sample.select(size.alias("size"))
        .orderBy("size")
        .limit(max_rows)
        .toArrow()["size"]
    )
    fitting = sizes.to_numpy()[np.cumsum(sizes.to_numpy()) <= max_bytes]
    short = sample.filter(size <= int(fitting.max(initial=0)))
    return short.orderBy(size, "text", "label").limit(len(fitting))


def _stratified_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    if not counts:
        return labels.limit(0)
    sizes = F.create_map(*(F.lit(value) for row in counts for value in row))
    # About how many rows of the same label have a smaller hash.
    place = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * sizes[F.col("label")]
    return (
        labels.filter(place <= max_rows / len(counts))
        .orderBy(place, "label")
        .limit(max_rows)
    )
