"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int, doc_id: str = "doc_id", text_col: str = "text") -> tuple[list[bytes], list[int]]:
    """Up to ``most`` different labelled texts, chosen by a hash of their ids, and their labels.

    ``allowed`` says which ids may be learned from. Only the chosen ids, whose number is
    bounded, are joined with the texts. Null labels and texts are left out.
    """
    chosen = labels.where(allowed & F.col(label).isNotNull()).select(F.col(doc_id), F.col(label).cast("int").alias("__label"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id, "__label").limit(most)
    rows = docs.select(doc_id, F.col(text_col).cast("string").cast("binary").alias("__text")).join(F.broadcast(chosen), doc_id).where("__text is not null")
    found = dict(sorted((bytes(t), y) for t, y in rows.select("__text", "__label").toLocalIterator()))
    return list(found), list(found.values())
