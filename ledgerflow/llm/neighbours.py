"""Text quality by the votes of the nearest labelled texts.

Texts are described by counts of character patterns and repetitions. A singular
value decomposition of the labelled texts' counts gives latent vectors; every
document is compared with all of them by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.sequences import sums
from ledgerflow.llm.words import numbered, slices, split_words, utf8

# Kinds of bytes: each ASCII symbol is its own kind; letters, digits and the rest are grouped.
_SYMBOLS = "\n !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 5 + len(_SYMBOLS)


def _kind(byte: int) -> int:
    c = chr(byte)
    if byte >= 128:
        return 0
    if c.isalpha():
        return 1 if c.islower() else 2
    return 3 if c.isdigit() else _SYMBOLS.index(c) + 5 if c in _SYMBOLS else 4


BYTE_KIND = np.array([_kind(b) for b in range(256)], np.int32)
GAPS = range(1, 9)
N_TERMS = KINDS * KINDS + len(GAPS) + 1


def term_matrix(texts: list[bytes | None]) -> np.ndarray:
    """A row of damped, normalised term counts for each whole text.

    Terms are pairs of neighbouring character kinds, words that also stand 1 to 8 words
    earlier, and runs of three words that occur more than once in the text.
    """
    out = np.zeros((len(texts), N_TERMS), np.float32)
    for i, text in enumerate(texts):
        kinds = BYTE_KIND[np.frombuffer(text or b"", np.uint8)]
        out[i, : KINDS * KINDS] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / max(1, len(kinds))
    words = [split_words(t) for t in texts]
    lengths = np.array(list(map(len, words)), np.int64)
    ids, _ = numbered(words)
    owner = np.repeat(np.arange(len(texts)), lengths)
    per_word = 1 / np.maximum(1, lengths)
    for column, gap in enumerate(GAPS, KINDS * KINDS):
        same = np.zeros(len(ids))
        same[gap:] = (ids[gap:] == ids[:-gap]) & (owner[gap:] == owner[:-gap])
        out[:, column] = sums(same, lengths) * per_word
    if len(ids) > 2:
        mix = np.uint64(0x9E3779B97F4A7C15)
        runs = owner[2:].astype(np.uint64)
        for k in range(3):
            runs = (runs ^ (runs >> np.uint64(29))) * mix + ids[k : len(ids) - 2 + k].astype(np.uint64)
        order = np.argsort(runs)
        equal = runs[order][1:] == runs[order][:-1]
        again = np.zeros(len(ids))
        again[order[np.r_[equal, False] | np.r_[False, equal]] + 2] = owner[2:][order[np.r_[equal, False] | np.r_[False, equal]]] == owner[:-2][order[np.r_[equal, False] | np.r_[False, equal]]]
        out[:, -1] = sums(again, lengths) * per_word
    out = np.log1p(100 * out)
    return out / np.maximum(1e-9, np.linalg.norm(out, axis=1, keepdims=True))


@dataclass
class Neighbours:
    """Latent vectors of labelled texts (unit length), their labels, and the way into their space."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        v = terms @ self.axes
        return v / np.maximum(1e-9, np.linalg.norm(v, axis=1, keepdims=True))

    def vote(self, terms: np.ndarray, nearest: int, block: int = 512) -> np.ndarray:
        """Share of label 1 among the ``nearest`` labelled texts, weighted by similarity."""
        out, k = np.empty(len(terms)), min(nearest, len(self.labels))
        if not k:
            return np.full(len(terms), 0.5)
        latent = self.latent(terms)
        for start in range(0, len(terms), block):
            cosine = latent[start : start + block] @ self.vectors.T
            top = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(cosine, top, 1).astype(np.float64)
            weight = 1 / (1.001 - np.clip(near, 0, 1))
            out[start : start + block] = (weight * self.labels[top]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def fit(texts: list[bytes], labels: list[int], dimensions: int = 32) -> Neighbours:
    """The latent space of labelled texts, by singular value decomposition of their terms."""
    terms = term_matrix(texts)
    _, axes = np.linalg.eigh(terms.T.astype(np.float64) @ terms)
    model = Neighbours(axes[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, dimensions), np.float32), np.array(labels, np.float64))
    model.vectors = model.latent(terms)
    return model


def quality_scores(docs: DataFrame, model: Neighbours, doc_id: str = "doc_id", text_col: str = "text", nearest: int = 15) -> DataFrame:
    """One row per document: its id and ``score``, the weighted share of good neighbours.

    The labelled vectors are broadcast; their number is bounded by the sample the model was
    fitted to. Null and empty texts are compared like any other; with no labelled text
    every score is 0.5. Repeated documents each get a row; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    read = docs.select(F.col(text_col).cast("string").alias("__text"), F.col(doc_id))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(0))
            scores = [sent.value.vote(term_matrix(texts[part]), nearest) for part in slices(texts, 4 << 20)]
            yield pa.record_batch([batch.column(1), pa.array(np.concatenate(scores or [np.zeros(0)]))], names=["__id", "score"])

    return read.mapInArrow(score, f"__id {read.schema[1].dataType.simpleString()}, score double").withColumnRenamed("__id", doc_id)
