"""Near-duplicates by the share of word runs in common, found with an LSH forest.

Each set of word runs gets a signature of minima under many hash functions; two sets
agree in one with the probability of their similarity. The signatures are sorted in
several orders, each beginning at other minima, and sets that share a prefix in an order
are candidates. Where a prefix is crowded, longer ones are used. Candidates connect the
sets into families, and within a family links are found on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.simhash import shingles
from ledgerflow.llm.words import slices, split_words, utf8
from ledgerflow.session import checkpointed

MINIMA, ORDERS, DEPTH = 64, 21, 3
FACTORS = np.random.default_rng(7).integers(2**63, size=MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Sets that one task compares in memory: their signatures take 4 MB.
CROWD = 16384
# Pairs that agree in fewer minima than this share of them are no candidates. At a
# similarity of 0.8 that is five standard deviations below the expected number.
LEAST_AGREEING = 0.55
# Word runs that one task compares in full (32 MB of hashes).
BLOCK_RUNS = 1 << 22
# Up to this many ids are broadcast to choose texts by; more are joined by a shuffle.
FEW_IDS = 500_000


def _binary(values: np.ndarray) -> pa.Array:
    """The rows of an array, each as bytes."""
    width = values.dtype.itemsize * values.shape[1]
    offsets = np.arange(0, width * (len(values) + 1), width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _hashed_sets(texts: list[bytes | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of words, and where each text's begin."""
    runs = [set(shingles(split_words(t), length)) for t in texts]
    bounds = np.cumsum([0, *map(len, runs)])
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(runs)), np.uint64, int(bounds[-1])), bounds


def _set_ids(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits for each set that do not depend on the order of its hashes."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * FACTORS[0]
    return np.stack([np.add.reduceat(h, starts) for h in (hashes, mixed ^ (mixed >> np.uint64(29)))], axis=1)


def signatures(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", length: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``set`` and ``signature`` of every document; the last two are null without words."""
    read = docs.select(F.col(text_col).cast("string").alias("__text"), F.col(doc_id).alias("__id"), F.xxhash64(text_col).alias("text_hash"))

    names = ["__id", "text_hash", "n_shingles", "set", "signature"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(0))
            for part in slices(texts, 4 << 20):
                hashes, bounds = _hashed_sets(texts[part], length)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                sets, minima = np.zeros((0, 2), np.uint64), np.zeros((0, MINIMA), np.uint32)
                if len(full):
                    starts = bounds[full]
                    sets = _set_ids(hashes, starts)
                    # The low half of a minimum tells more than the high one, which is small in large sets.
                    minima = np.stack([np.minimum.reduceat(hashes * f, starts).astype(np.uint32) for f in FACTORS], axis=1)
                at = np.full(len(n), -1)
                at[full] = np.arange(len(full))
                at = pa.array(at, mask=at < 0)
                given = [c.slice(part.start, len(n)) for c in batch.columns[1:]]
                yield pa.record_batch([*given, pa.array(n, pa.int64()), _binary(sets).take(at), _binary(minima).take(at)], names=names)

    kind = read.schema["__id"].dataType.simpleString()
    return read.mapInArrow(sign, f"__id {kind}, text_hash long, n_shingles long, set binary, signature binary").withColumnRenamed("__id", doc_id)


def _keyed(nodes: DataFrame, depth: int) -> DataFrame:
    """``nodes`` with a ``region`` for each order: a hash of the first ``depth`` minima there."""
    order = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))) if "order" not in nodes.columns else F.col("order")
    prefix = F.substring(F.concat("signature", "signature"), 4 * DEPTH * F.col("order") + 1, F.lit(4 * depth))
    return nodes.withColumn("order", order).withColumn("region", F.xxhash64("order", prefix))


def _regions(nodes: DataFrame) -> DataFrame:
    """``set``, ``region`` and its size ``n``; a crowded region is cut by longer prefixes."""
    found, depth, keyed = None, DEPTH, _keyed(nodes, DEPTH)
    while True:
        sizes = checkpointed(keyed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1"))
        last = depth >= MINIMA or sizes.where(F.col("n") > CROWD).isEmpty()
        part = keyed.join(sizes if last else sizes.where(F.col("n") <= CROWD), "region").select("set", "region", "n")
        found = found.union(part) if found else part
        if last:
            return found
        depth *= 2
        crowded = keyed.join(sizes.where(F.col("n") > CROWD), "region", "left_semi")
        keyed = _keyed(checkpointed(crowded.select("set", "signature", "order")), depth)


def _in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``rows`` with a ``bucket``: their group, or for a group of several blocks each pair of blocks."""
    cut = rows.withColumns({"own": F.pmod(F.xxhash64("set"), blocks), "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    return cut.withColumn("bucket", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other")


def _compared(rows: DataFrame, compare: Callable[[pa.Array], list[tuple[int, int]]]) -> DataFrame:
    """Pairs ``a``, ``b`` of the ``set`` column that ``compare`` finds in each bucket.

    ``rows`` are ``bucket``, ``set`` and a column to compare by. A task holds one bucket and
    one batch of rows at a time.
    """
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({})
        for batch in chain(batches, [None]):
            parts = [held] * bool(len(held)) + ([pa.Table.from_batches([batch])] if batch else [])
            if not parts:
                continue
            rows = pa.concat_tables(parts)
            # Equal documents arrive once for each copy.
            new = pc.or_(pc.not_equal(rows["set"][1:], rows["set"][:-1]), pc.not_equal(rows["bucket"][1:], rows["bucket"][:-1]))
            rows = rows.filter(pa.chunked_array([[True], *new.chunks]))
            bucket, sets, values = (rows.column(k).combine_chunks() for k in range(3))
            ends = np.append(np.flatnonzero(np.diff(bucket.to_numpy())) + 1, len(bucket))
            if batch is not None:
                ends = ends[:-1]  # the last bucket may go on
            pairs, start = [], 0
            for end in ends.tolist():
                pairs += [(start + i, start + j) for i, j in compare(values.slice(start, end - start))]
                start = end
            yield pa.record_batch([sets.take(pa.array([p[k] for p in pairs], pa.int64())) for k in (0, 1)], schema=schema)
            held = rows.slice(start)

    found = rows.repartition("bucket").sortWithinPartitions("bucket", "set").mapInArrow(run, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _join(group: np.ndarray, i: int, near: np.ndarray) -> list[tuple[int, int]]:
    """Join the groups of ``near`` to that of ``i``; returns one pair for each of them."""
    joined, first = np.unique(group[near], return_index=True)
    group[np.isin(group, joined)] = group[i]
    return [(i, j) for j in near[first].tolist()]


def _agreeing(signatures: pa.Array) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose minima agree often enough, directly or through others."""
    minima = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, MINIMA)
    pairs, group = [], np.arange(len(minima))
    for i in range(len(minima) - 1):
        apart = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        near = apart[(minima[apart] == minima[i]).mean(axis=1) >= LEAST_AGREEING]
        if len(near):
            pairs += _join(group, i, near)
        if len(pairs) == len(minima) - 1:
            break
    return pairs


def _alike(texts: pa.Array, length: int, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all texts with enough runs in common, directly or through others."""
    parts = [_hashed_sets(t, length) for t in (utf8(texts)[part] for part in slices(utf8(texts), 4 << 20))]
    size = np.concatenate([np.diff(bounds) for _, bounds in parts])
    owner = np.repeat(np.arange(len(size)), size)
    _, runs = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
    # By size, since sets much larger than another one cannot be near it.
    order = np.argsort(size, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    runs, size = runs[np.argsort(place[owner], kind="stable")], size[order]
    start = np.cumsum(size) - size
    last = np.searchsorted(size, 100 * size // percent, side="right")
    pairs, group, own = [], np.arange(len(size)), np.zeros(runs.max(initial=0) + 1, bool)
    for i, end in enumerate(last.tolist()):
        if (group[i + 1 : end] == group[i]).all():
            continue
        mine = runs[start[i] : start[i] + size[i]]
        own[mine] = True
        common = np.add.reduceat(own[runs[start[i + 1] : start[end - 1] + size[end - 1]]], start[i + 1 : end] - start[i + 1], dtype=np.int64)
        own[mine] = False
        near = i + 1 + np.flatnonzero(100 * common >= percent * (size[i] + size[i + 1 : end] - common))
        near = near[group[near] != group[i]]
        if len(near):
            pairs += _join(group, i, near)
    return [(int(order[i]), int(order[j])) for i, j in pairs]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", length: int = 4, percent: int = 80) -> DataFrame:
    """Every document's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    A document's set holds its distinct runs of ``length`` words (A-Z lower-cased, between
    ASCII white space), or all its words if it has fewer. Two documents are linked if their
    common runs are at least ``percent`` of all their runs; the component id is the smallest
    id that links reach. Documents without words, null included, are linked with nothing.
    Equal sets count as one from the start. Repeated documents each get a row, with equal
    values; null ids are a component's id only if it has no other. An empty table gives an
    empty result.
    """
    signed = checkpointed(signatures(docs, doc_id, text_col, length))
    first = F.min(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), "text_hash"))
    nodes = signed.where("set is not null").groupBy("set")
    nodes = checkpointed(nodes.agg(first.alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("runs")))

    regions = _in_blocks(_regions(nodes), "region", F.ceil(F.col("n") / CROWD)).select("bucket", "set")
    candidates = _compared(regions.join(nodes.select("set", "signature"), "set").select("bucket", "set", "signature"), _agreeing)
    family = connected_components(candidates).select(F.col("node").alias("set"), F.col("component").alias("family"))
    members = checkpointed(nodes.select("set", "first", "runs").join(family, "set"))
    blocks = members.groupBy("family").agg(F.ceil(F.sum("runs") / BLOCK_RUNS).alias("blocks"))
    members = _in_blocks(members.join(blocks, "family"), "family", F.col("blocks")).select("bucket", "set", "first")

    # Documents that share an id may differ, so the hash of the text is compared too.
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    chosen = F.broadcast(members) if members.limit(FEW_IDS + 1).count() <= FEW_IDS else members
    texts = texts.join(chosen, F.col("id").eqNullSafe(F.col("first.id")) & (texts["text_hash"] == F.col("first.text_hash")))
    links = _compared(texts.select("bucket", "set", "text"), lambda found: _alike(found, length, percent))

    component = connected_components(links).withColumnRenamed("node", "set")
    known = checkpointed(nodes.select("set", "first").join(component, "set", "left").withColumn("component", F.coalesce("component", "set")))
    smallest = known.groupBy("component").agg(F.min("first")["id"].alias("component_id"))
    found = signed.select(doc_id, "n_shingles", "set").join(known.join(smallest, "component").select("set", "component_id"), "set", "left")
    component_id = F.when(F.col("set").isNull(), F.col(doc_id)).otherwise(F.col("component_id"))
    return found.select(doc_id, "n_shingles", component_id.alias("component_id"), F.col(doc_id).eqNullSafe(component_id).alias("kept"))
