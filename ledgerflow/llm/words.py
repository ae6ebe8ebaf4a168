"""Fast splitting of whole texts into words, shared by the corpus operators.

Texts are handled as UTF-8 bytes: the separators below are all single bytes, so
splitting bytes gives the same words as splitting characters and runs in C.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A-Z become a-z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# As LOWER, and every ASCII character that is neither letter nor digit separates words.
ALPHANUMERIC = bytes(
    LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def split_words(text: bytes | None, table: bytes = LOWER) -> list[bytes]:
    """Words of a UTF-8 text after mapping its bytes by ``table``; null has none."""
    return text.translate(table).split() if text else []


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def numbered(lists: list[list[bytes]]) -> tuple[np.ndarray, list[bytes]]:
    """All words of ``lists`` as numbers, and the distinct word behind each number."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    total = sum(map(len, lists))
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(lists)), np.int64, total)
    return ids, list(numbers)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit key for each word (signed, as Spark's long)."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def slices(texts: list[bytes | None], max_bytes: int) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``max_bytes`` each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > start and size + n > max_bytes:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def term_counts(docs: DataFrame, text_col: str = "text", table: bytes = LOWER) -> DataFrame:
    """Occurrences of every word over all texts: ``term`` (64-bit key), ``n``.

    Each task counts its own words first, so only distinct words are shuffled.
    """
    schema = pa.schema([("term", pa.int64()), ("n", pa.int64())])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([word_keys(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))], schema=schema)
            counts.clear()
            return out

        for batch in batches:
            texts = utf8(batch.column(0))
            for part in slices(texts, 8 << 20):
                for text in texts[part]:
                    counts.update(split_words(text, table))
                if len(counts) > 1_000_000:
                    yield flush()
        yield flush()

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count_words, "term long, n long")
    return found.groupBy("term").agg(F.sum("n").alias("n"))
