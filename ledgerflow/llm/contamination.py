"""Benchmark decontamination: find test passages inside training documents.

Documents are indexed shard by shard. Each shard's words become an FM-index
(``phrase_index``); the word windows of the benchmark items are searched in it
backwards, their occurrences are located and merged into spans to remove.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.phrase_index import PhraseIndex
from ledgerflow.llm.words import ALPHANUMERIC, slices, split_words, utf8

WORD = re.compile("[^ ]+")  # after mapping by ALPHANUMERIC
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Phrases:
    """The word windows of a block of benchmark items, grouped by length."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.number: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        self.items = [item for item, _ in items]
        for i, (_, text) in enumerate(items):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in split_words(text, ALPHANUMERIC)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[k : k + window]), set()).add(i)
        lengths = sorted({len(w) for w in windows})
        self.by_length = {n: np.array([w for w in windows if len(w) == n]) for n in lengths}
        self.owners = {n: [owners for w, owners in windows.items() if len(w) == n] for n in lengths}


def _blocks(items: DataFrame, item_id: str, text_col: str, window: int, block_bytes: int) -> Iterator[bytes]:
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text_col).cast("string").cast("binary"))
    for item, text in rows.toLocalIterator():
        block.append((item, None if text is None else bytes(text)))
        size += len(text or b"")
        if size >= block_bytes:
            yield zlib.compress(pickle.dumps(Phrases(block, window)), 1)
            block, size = [], 0
    if block:
        yield zlib.compress(pickle.dumps(Phrases(block, window)), 1)


def _search(words: list[list[bytes]], bounds: np.ndarray, phrases: Phrases, edges: np.ndarray, owners: list[set[str]]) -> None:
    """Adds what one block finds in one shard: +1/-1 in ``edges`` where hits begin and end, and item ids by document."""
    if not phrases.by_length:
        return
    ids = np.fromiter(map(phrases.number.get, chain.from_iterable(words), repeat(0)), np.int64, int(bounds[-1]))
    # Stretches of benchmark words within a document; one shorter than the shortest phrase can't hold any.
    known = np.r_[False, ids > 0, False]
    edge = np.zeros(len(ids) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(known[1:-1] & (edge[:-1] | ~known[:-2]))
    ends = np.flatnonzero(known[1:-1] & (edge[1:] | ~known[2:])) + 1
    long = ends - starts >= min(phrases.by_length)
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return
    length = ends - starts
    first = np.cumsum(length + 1) - length - 1  # where each stretch begins in the indexed text
    symbols = np.zeros(int(length.sum()) + len(length), np.int64)
    at = np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)
    source = np.repeat(starts - first, length) + at
    symbols[at] = ids[source]
    index = PhraseIndex(symbols, len(phrases.number) + 1)
    for n, windows in phrases.by_length.items():
        low, high = index.search(windows)
        hits = high - low
        which = np.repeat(np.arange(len(windows)), hits)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        position = index.locate(rows)
        position += (starts - first)[np.searchsorted(first, position, side="right") - 1]
        np.add.at(edges, position, 1)
        np.add.at(edges, position + n, -1)
        document = np.searchsorted(bounds, position, side="right") - 1
        for pair in np.unique(document * len(windows) + which):
            d, w = divmod(int(pair), len(windows))
            owners[d].update(phrases.items[i] for i in phrases.owners[n][w] if phrases.items[i] is not None)


def _spans(hit: np.ndarray, text: bytes) -> list[dict[str, int]]:
    """Character spans of the stretches of hit words."""
    edge = np.diff(np.r_[0, hit, 0].astype(np.int8))
    at = [m.span() for m in WORD.finditer(text.translate(ALPHANUMERIC).decode())]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)]


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with a blank in the place of each of its ``spans`` (in order, apart from one another)."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"].cast("int")))
    ends = F.concat(F.transform(spans, lambda s: s["start"].cast("int")), F.array(F.length(text)))
    parts = F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start))
    return F.when(F.size(spans) > 0, F.array_join(parts, " ")).otherwise(text)


def benchmark_spans(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: tuple[str, ...] = (),
    window: int = 13,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """One row per document with the benchmark passages found in it.

    Returns ``doc_id``, the ``keep`` columns, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids of the items found) and ``spans`` (merged
    character spans to remove, end exclusive). Words are runs of letters, digits
    and non-ASCII characters, A-Z lower-cased. A window is ``window`` consecutive
    words of an item, or all words of a shorter one.

    A null or empty text has no words and no hits; an item without words is never
    found; an item whose id is null marks words but isn't listed; equal ids are
    listed once; repeated documents each get a row; an empty ``items`` finds nothing.

    The items are a given query set: the driver reads them in blocks of
    ``block_bytes`` and sends each on its own, packed. Every shard of about
    ``shard_bytes`` of text is searched for every block in turn, so a task's memory
    depends on neither table's size.
    """
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in _blocks(items, item_id, item_text, window, block_bytes)]
    read = docs.select(F.col(text_col).cast("string").alias("__text"), F.col(doc_id), *[F.col(c) for c in keep])
    found = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", SPANS)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(0))
            for part in slices(texts, shard_bytes):
                words = [split_words(t, ALPHANUMERIC) for t in texts[part]]
                bounds = np.cumsum([0, *map(len, words)])
                edges = np.zeros(int(bounds[-1]) + 1, np.int64)
                owners: list[set[str]] = [set() for _ in words]
                for block in blocks:
                    _search(words, bounds, pickle.loads(zlib.decompress(block.value)), edges, owners)
                hit = np.cumsum(edges) > 0
                rows = [(len(w), hit[a : a + len(w)]) for w, a in zip(words, bounds, strict=False)]
                yield pa.record_batch(
                    [
                        *batch.slice(part.start, part.stop - part.start).columns[1:],
                        pa.array([n for n, _ in rows], pa.int64()),
                        pa.array([int(h.sum()) for _, h in rows], pa.int64()),
                        pa.array([sorted(o) for o in owners], pa.list_(pa.string())),
                        pa.array([_spans(h, t) if h.any() else [] for (_, h), t in zip(rows, texts[part], strict=True)], SPANS),
                    ],
                    names=[*batch.schema.names[1:], *found.names],
                )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    return read.mapInArrow(search, f"{columns}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")
