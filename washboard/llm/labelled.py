"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no classifier learns from.

    It follows from the id alone; a null id counts as the empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int = 64 << 20) -> DataFrame:
    """doc_id, text and 0/1 label of labelled documents, chosen by a hash of their id.

    About as many are taken as keep to both ``max_rows`` and ``max_bytes`` of text; all of
    them, if they do.  Held-out documents and rows with a null label never take part.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    size = docs.select("doc_id", F.octet_length("text").alias("size")).join(known, "doc_id").agg(F.count("*"), F.sum("size")).first()
    share = min(max_rows / max(size[0], 1), max_bytes / max(size[1] or 0, 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return docs.select("doc_id", "text").join(known.where(place < share), "doc_id")


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """The model that ``fit`` makes of a bounded sample, in one task.

    Only the model comes to the driver, so its memory doesn't depend on the texts.
    """
    def one(table: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit(table.sort_by([("doc_id", "ascending"), ("label", "ascending")]).select(["text", "label"])))]})

    found = sample.groupBy().applyInArrow(one, "model binary").first()
    return pickle.loads(found[0]) if found else fit(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))
