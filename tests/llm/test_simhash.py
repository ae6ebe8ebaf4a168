"""Fingerprints, near links and groups against direct computation."""

import random
import re

import numpy as np
import xxhash

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.simhash import deduplicated, near_duplicates, near_links, pigeonring


def union(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_pigeonring_loses_no_near_pair():
    rng = random.Random(1)
    near = np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(5000)], np.uint64)
    assert pigeonring(near, 3).all()


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(2)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    bits = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(900):
        bits.append(flip(rng.choice(bits), rng.randint(1, 5)))
    bits = sorted(set(bits))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    want = union(bits, [(a, b) for i, a in enumerate(bits) for b in bits[:i] if (a ^ b).bit_count() <= 3])
    prints = spark.createDataFrame([(signed(b),) for b in bits], "bits long")
    for block in (4096, 3):
        pairs = [(r.a % 2**64, r.b % 2**64) for r in near_links(prints, block=block).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
        assert union(bits, pairs) == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(7, 7), (60, 61), (61, 60), (60, 61)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = union({n for e in edges for n in e}, edges)
    assert got == want


def test_groups_of_documents(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnop") + str(rng.randint(0, 50)) for _ in range(n))
    long = [text(400) for _ in range(10)]
    rows = [(i, t) for i, t in enumerate(long)] + [(20 + i, t + " END") for i, t in enumerate(long)] + [(40 + i, text(rng.randint(1, 5))) for i in range(30)]
    rows += [(90, None), (91, ""), (92, " \n"), (93, long[0]), (93, long[0]), (None, long[1]), (None, "only one")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string").repartition(3)
    prints = {(i, t): fingerprint(t) for i, t in rows}
    nodes = sorted(set(prints.values()))
    root = union(nodes, [(a, b) for i, a in enumerate(nodes) for b in nodes[:i] if (a ^ b).bit_count() <= 3])
    group = {}
    for (i, _), f in prints.items():
        if i is not None:
            group[root[f]] = min(group.get(root[f], i), i)
    got = near_duplicates(docs).collect()
    want = [(i, f"{prints[i, t]:016x}", group.get(root[prints[i, t]])) for i, t in rows]
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted(want, key=str)
    left = deduplicated(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted({str(g) for g in group.values()} | {"None"})
    assert near_duplicates(docs.limit(0)).count() == 0
