"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. Neighbouring chunks are joined at a
boundary that both encodings share and that nothing can cross; if the overlap holds
none, it is widened until it does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.words import slices


def encoded(tokenizer: Tokenizer, text: str, offset: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``text`` and where each token starts, counted from ``offset``."""
    e = tokenizer.encode(text, add_special_tokens=False)
    return np.asarray(e.ids, np.int64), np.fromiter((a for a, _ in e.offsets), np.int64, len(e)) + offset


def _seam(text: str, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], start: int, end: int, agree: int) -> int | None:
    """A position in text[start:end] where both encodings can be cut, nearest the middle.

    Both have the same ``agree`` tokens before and after it, and white space stands
    before it, which no token spans.
    """
    own = [(ids[(at >= start) & (at < end)], at[(at >= start) & (at < end)]) for ids, at in (left, right)]
    (a_ids, a_at), (b_ids, b_at) = own
    _, a, b = np.intersect1d(np.unique(a_at), np.unique(b_at), return_indices=True)
    common = np.unique(a_at)[a]
    for p in sorted(common, key=lambda p: abs(2 * p - start - end)):
        i, j = np.searchsorted(a_at, p), np.searchsorted(b_at, p)
        if p > start and text[p - 1] in " \n" and min(i, j) >= agree and min(len(a_at) - i, len(b_at) - j) >= agree:
            if all(np.array_equal(x[i - agree : i + agree], y[j - agree : j + agree]) for x, y in ((a_ids, b_ids), (a_at, b_at))):
                return int(p)
    return None


def count_huge(tokenizer: Tokenizer, text: str, chunk: int, overlap: int, agree: int = 4) -> int:
    """Tokens of ``text``, encoding ``chunk`` characters or little more at a time."""
    total, begin, end = 0, 0, min(chunk, len(text))  # tokens before ``begin`` are counted
    left = encoded(tokenizer, text[:end])
    while end < len(text):
        reach = overlap
        while True:
            start, stop = max(begin, end - reach), min(len(text), end + max(chunk, reach))
            right = encoded(tokenizer, text[start:stop], start)
            seam = _seam(text, left, right, start, end, agree)
            if seam is not None:
                total += int(((left[1] >= begin) & (left[1] < seam)).sum())
                begin, end, left = seam, stop, right
                break
            if start == begin:  # the overlap reaches back to what is counted: go on with one larger chunk
                end, left = stop, right
                break
            reach *= 2
    return total + int((left[1] >= begin).sum())


class WordCounts(dict):
    """Tokens of each word met so far. Words are divided by spaces and line ends, which no token spans."""

    def __init__(self, tokenizer: Tokenizer, most: int = 500_000):
        self.tokenizer, self.most = tokenizer, most

    def add(self, words: set[str]) -> None:
        """Counts the words that are new, many in one call."""
        if len(self) > self.most:
            self.clear()
        new = list(words.difference(self))
        for k in range(0, len(new), 4000):
            part = new[k : k + 4000]
            starts = np.cumsum([0, *(len(w) + 1 for w in part)])
            _, at = encoded(self.tokenizer, " ".join(part))
            counts = np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(part))
            self.update(zip(part, counts.tolist(), strict=True))


@lru_cache(maxsize=2)
def _loaded(definition: bytes) -> tuple[Tokenizer, WordCounts]:
    """One tokenizer and its word counts for each Python worker."""
    tokenizer = Tokenizer.from_buffer(definition)
    return tokenizer, WordCounts(tokenizer)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    doc_id: str = "doc_id",
    text_col: str = "text",
    huge: int = 32_768,
    overlap: int = 512,
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` is a JSON file of the tokenizers library whose pre-tokenizer
    drops white space. Counts equal ``encode(text, add_special_tokens=False)``. Texts of
    more than ``huge`` characters are encoded in chunks of that length, which share
    ``overlap`` characters at first. A null text is empty; empty texts have no tokens;
    repeated documents each get a row; an empty table gives an empty result.

    The driver reads the file and sends it to the workers.
    """
    with open(tokenizer_path, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    read = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"), F.col(doc_id))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _loaded(definition.value)
        for batch in batches:
            texts, counts = batch.column(0).to_pylist(), []
            for part in slices(texts, 2 << 20):
                words = [t.replace("\n", " ").split(" ") if len(t) <= huge else [] for t in texts[part]]
                known.add(set(chain.from_iterable(words)))
                counts += [sum(map(known.__getitem__, w)) if w else count_huge(tokenizer, t, huge, overlap) for w, t in zip(words, texts[part], strict=True)]
            n_bytes = [len(t.encode()) for t in texts]
            yield pa.record_batch([batch.column(1), pa.array(n_bytes, pa.int64()), pa.array(counts, pa.int64())], names=["__id", "n_bytes", "n_tokens"])

    kind = read.schema[1].dataType.simpleString()
    return read.mapInArrow(count, f"__id {kind}, n_bytes long, n_tokens long").withColumnRenamed("__id", doc_id)
