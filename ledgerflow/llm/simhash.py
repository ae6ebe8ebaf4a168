"""SimHash near-duplicates: fingerprints, links between them, and their groups.

Candidates are found by pigeonring filtering. Split the bits into ring segments: if
two fingerprints differ in few bits, some chain of consecutive segments keeps within
its share of them at every length. Its first segment is then equal, the first two
differ in at most one bit, and so on. So pairs are only looked for among fingerprints
that agree in a segment and in half of the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.words import slices, split_words, utf8
from ledgerflow.session import checkpointed

SEGMENTS, BITS = 4, 16
LANES = np.uint64(0x0101010101010101)


def shingles(words: list[bytes], length: int) -> list[bytes]:
    """Runs of ``length`` words; a shorter text is one run, an empty one has none."""
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[k:] for k in range(length)), strict=False)))


def fingerprints_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each document's slice of 64-bit ``hashes``, the bits set in over half of them."""
    n = np.diff(bounds)
    full = np.flatnonzero(n)
    out = np.zeros(len(n), np.uint64)
    if not len(full):
        return out
    # Sums of up to 255 hashes fit in bytes, so eight bits are counted in one addition.
    blocks = -(-n[full] // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(bounds[full], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    for shift in map(np.uint64, range(8)):
        sums = np.add.reduceat((hashes >> shift) & LANES, starts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        for byte in range(8):
            out[full] |= (2 * counts[:, byte] > n[full]).astype(np.uint64) << (np.uint64(8 * byte) + shift)
    return out


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) of every document.

    A-Z are lower-cased; words stand between ASCII white space. Texts without words,
    null included, have fingerprint 0.
    """
    read = docs.select(F.col(text_col).cast("string").alias("__text"), F.col(doc_id), F.xxhash64(text_col).alias("text_hash"))

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = utf8(batch.column(0)), []
            for part in slices(texts, 4 << 20):
                runs = [shingles(split_words(t), shingle) for t in texts[part]]
                bounds = np.cumsum([0, *map(len, runs)])
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(runs), repeat(seed)), np.uint64, int(bounds[-1]))
                found.append(fingerprints_of(hashes, bounds))
            yield pa.record_batch([*batch.columns[1:], np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)], names=["__id", "text_hash", "bits"])

    kind = read.schema[1].dataType.simpleString()
    return read.mapInArrow(hash_all, f"__id {kind}, text_hash long, bits long").withColumnRenamed("__id", doc_id)


def pigeonring(differing: np.ndarray, most: int) -> np.ndarray:
    """Whether some chain of segments keeps within its share of ``most`` differing bits at every length."""
    bits = np.stack([np.bitwise_count((differing >> np.uint64(BITS * k)) & np.uint64(2**BITS - 1)) for k in range(SEGMENTS)])
    passes = np.zeros(len(differing), bool)
    for start in range(SEGMENTS):
        sums = np.cumsum(np.roll(bits, -start, axis=0), axis=0, dtype=np.int64)
        passes |= (sums * SEGMENTS <= np.arange(1, SEGMENTS + 1)[:, None] * most).all(axis=0)
    return passes


def _links(bits: np.ndarray, bucket: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that are near one another, directly or through others.

    ``bucket`` is sorted. Pairs are compared in memory; those already joined are skipped,
    so there are fewer links than fingerprints.
    """
    root, links = np.arange(len(bits)), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return int(i)

    left, step = np.arange(len(bits)), 0
    while True:
        step += 1
        left = left[left + step < len(bits)]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            return links
        apart = left[root[left] != root[left + step]]
        differing = bits[apart] ^ bits[apart + step]
        near = pigeonring(differing, most)
        near[near] = np.bitwise_count(differing[near]) <= most
        for i in apart[near].tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if near.any():
            while not np.array_equal(root, root[root]):
                root = root[root]


def near_links(prints: DataFrame, most: int = 3, block: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` in ``prints`` within ``most`` differing bits.

    Not every near pair is returned, but any two near fingerprints are connected. A
    bucket of more than ``block`` fingerprints is cut into blocks, and each pair of blocks
    is a task's bucket of its own, so none grows without limit.
    """
    if most >= SEGMENTS:
        raise ValueError(f"with {SEGMENTS} segments at most {SEGMENTS - 1} bits may differ")
    part = lambda at, n: F.shiftrightunsigned("bits", at % 64).bitwiseAND(F.lit(2**n - 1))
    keys = [
        F.lit(2 * k + half) + 8 * (part(BITS * k, BITS) + 2**BITS * part(BITS * (k + 1) + half * BITS // 2, BITS // 2))
        for k in range(SEGMENTS)
        for half in (0, 1)
    ]
    keyed = prints.select("bits").distinct().select("bits", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("bits"), F.coalesce("blocks", F.lit(1)))
    cut = keyed.join(sizes, "key", "left").select("bits", "key", own.alias("own"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cut = cut.select("bits", "key", "own", other.alias("other"))
    cut = cut.select("bits", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, bucket = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            done = len(bucket)
            if batch is not None:
                bits = np.concatenate((bits, batch.column(0).to_numpy().view(np.uint64)))
                bucket = np.concatenate((bucket, batch.column(1).to_numpy()))
                done = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0  # the last bucket may go on
            links = np.array(_links(bits[:done], bucket[:done], most), np.int64).reshape(-1, 2)
            a, b = (bits[links[:, k]].view(np.int64) for k in (0, 1))
            yield pa.record_batch([a, b], schema=schema)
            bits, bucket = bits[done:], bucket[done:]

    return cut.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", shingle: int = 3, most: int = 3) -> DataFrame:
    """Every document's ``fingerprint`` (hex digits), ``component_id`` and whether it is ``kept``.

    Fingerprints of ``shingle`` words link at ``most`` or fewer differing bits. The component
    id is the smallest id that links reach, itself included. One text of each component
    is kept: that of the smallest id. Also returns ``text_hash``. Null ids are never a
    component's id unless it has no other. Repeated documents each get a row, with
    equal values; an empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, doc_id, text_col, shingle))
    component = connected_components(near_links(prints, most)).select(F.col("node").alias("bits"), "component")
    first = F.min(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), "text_hash"))
    by_print = prints.groupBy("bits").agg(first.alias("first")).join(component, "bits", "left")
    by_print = checkpointed(by_print.select("bits", "first", F.coalesce("component", "bits").alias("component")))
    groups = by_print.groupBy("component").agg(F.min("first").alias("first"))
    known = by_print.select("bits", "component").join(groups, "component").select("bits", "first")
    kept = F.col(doc_id).eqNullSafe(F.col("first.id")) & (F.col("text_hash").eqNullSafe(F.col("first.text_hash")))
    return prints.join(known, "bits").select(
        doc_id, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"), "text_hash", kept.alias("kept")
    )


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    found = near_duplicates(docs, doc_id, text_col, **settings)
    kept = found.where("kept").select(F.col(doc_id).alias("__id"), F.col("text_hash").alias("__kept")).distinct()
    rows = docs.withColumn("__hash", F.xxhash64(text_col))
    chosen = rows.join(kept, rows[doc_id].eqNullSafe(kept["__id"]) & (rows["__hash"] == kept["__kept"]), "left_semi")
    # Rows that repeat both id and text are one document.
    copy = F.row_number().over(Window.partitionBy(doc_id, "__hash").orderBy(doc_id))
    return chosen.withColumn("__copy", copy).where("__copy = 1").drop("__copy", "__hash")
