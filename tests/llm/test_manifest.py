"""Manifest trees and proofs against a plain recursion."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """Top of a tree, and for each leaf its siblings from below, left to right."""
    paths = [(i, []) for i in range(len(nodes))]
    while len(nodes) > 1:
        for k, (at, siblings) in enumerate(paths):
            run = range(at // fanout * fanout, min(len(nodes), at // fanout * fanout + fanout))
            siblings += [nodes[i] for i in run if i != at]
            paths[k] = (at // fanout, siblings)
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], [s for _, s in paths]


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("fanout", [16, 2])
def test_roots_and_proofs(spark, monkeypatch, fanout):
    # With a fan-out of two, groups of more than eight rows need trees above their blocks.
    monkeypatch.setattr(manifest, "FANOUT", fanout)
    monkeypatch.setattr(manifest, "BLOCK", fanout**manifest.LEVELS)
    rng = random.Random(1)
    sizes = {None: 1, "a": 17, "b": 16, "é": 300, "z": 1, "": 33, **{f"s{i}": 2 for i in range(12)}}
    rows = [(rng.choice([i, i, None]), s, rng.choice(["x", None, "ü "])) for s, n in sizes.items() for i in range(n)]
    rows += [(7, "a", "x")] * 3
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], leaf(*row)))
    tops, proofs = [], defaultdict(list)
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        nodes = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        top, paths = climb([d for _, d in nodes], fanout)
        tops.append(top)
        for (i, digest), path in zip(nodes, paths, strict=True):
            proofs[source, top].append((i, digest, path))
    root, last = climb(tops, fanout)
    want = [(i, s, d, top, root, sha("".join(path + above)), root) for ((s, top), found), above in zip(proofs.items(), last, strict=True) for i, d, path in found]

    docs = spark.createDataFrame(rows, "id long, root string, text string").repartition(4)
    leaves = docs.select("id", "root", manifest.row_digest(F.col("id"), F.col("root"), F.col("text")).alias("leaf"))
    leaves = leaves.withColumnRenamed("root", "source")
    found = manifest.manifest(leaves, "source", "id")
    proof = F.col("proof")
    got = found.select("id", "source", "leaf", "subroot", "root", manifest.siblings_digest(proof), manifest.folded(F.col("leaf"), proof)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    changed = found.select(manifest.folded(F.sha2("leaf", 256), proof) == F.col("root")).distinct().collect()
    assert [tuple(r) for r in changed] == [(False,)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, source string, leaf string")
    assert manifest.manifest(none, "source", "id").count() == 0
