"""Benchmark passages found through the index equal those of a direct search."""

import random
import re

from ledgerflow.llm.contamination import benchmark_spans

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def direct(docs, items, window):
    """Marks every window of every item word by word."""
    out = []
    for doc_id, text in docs:
        words = WORDS.findall(lower(text))
        hit, found = [False] * len(words), set()
        for item, passage in items:
            w = WORDS.findall(lower(passage))
            for k in range(max(1, len(w) - window + 1) if w else 0):
                part = w[k : k + window]
                for i in range(len(words) - len(part) + 1):
                    if words[i : i + len(part)] == part:
                        hit[i : i + len(part)] = [True] * len(part)
                        found.add(item)
        out.append((doc_id, len(words), sum(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def test_equals_direct_search(spark):
    rng = random.Random(3)
    vocabulary = ["Ab", "b", "cé", "d4", "ß", "e-f", "G"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(8)] + [(8, None), (9, "?!"), (None, "zz yy"), (3, "uu vv ww xx")]
    docs = [(i, text(rng.choice([3, 20, 60]))) for i in range(30)]
    docs += [(30, None), (31, ""), (32, items[0][1]), (32, items[0][1]), (33, "zz yy. uu"), (34, "vv ww xx uu vv ww xx " * 40), (None, "uu vv ww xx")]
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    b = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 20):
        got = benchmark_spans(d, b, window=4, shard_bytes=500, block_bytes=block_bytes).collect()
        assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=str) == direct(docs, items, 4)
    texts = dict(docs)
    for r in got:
        assert sum(len(WORDS.findall(lower(texts[r.doc_id][s.start : s.end]))) for s in r.spans) == r.n_hit


def test_empty_tables_and_clashing_columns(spark):
    d = spark.createDataFrame([(1, "a b c", 5, "x")], "doc_id long, text string, n_hit long, items string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.doc_id, r.n_words, r.n_hit) for r in benchmark_spans(d, none).collect()] == [(1, 3, 0)]
    assert benchmark_spans(d.limit(0), none).count() == 0
