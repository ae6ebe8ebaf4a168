"""Near-duplicate groups by shared word runs, against a comparison of all pairs."""

import random
import re

from ledgerflow.llm import minhash
from tests.llm.test_simhash import union


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + 4]) for i in range(len(words) - 3)} or ({" ".join(words)} if words else set())


def check(spark, rows):
    sets = [runs(t) for _, t in rows]
    nodes = range(len(rows))
    pairs = [(i, j) for i in nodes for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = union(nodes, pairs)
    least = {}
    for i in nodes:
        if rows[i][0] is not None:
            least[root[i]] = min(least.get(root[i], rows[i][0]), rows[i][0])
    want = [(d, len(sets[i]), least.get(root[i]), d == least.get(root[i])) for i, (d, _) in enumerate(rows)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, set string, first string").repartition(5)
    assert sorted(map(str, map(tuple, minhash.near_duplicates(docs).collect()))) == sorted(map(str, want))


def documents():
    rng = random.Random(1)
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randint(0, 99))
    texts = [[word() for _ in range(rng.choice([3, 5, 8, 20, 90, 300]))] for _ in range(80)]
    for words in list(texts):
        for _ in range(rng.randint(0, 6)):
            words = list(words)
            for _ in range(rng.randint(1, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = word()
            texts.append(words)
    # Many texts share a long passage without being near one another.
    passage = [word() for _ in range(60)]
    texts += [passage + [word() for _ in range(40)] for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(900, None), (901, ""), (902, " \n"), (903, texts[5][0].upper()), (904, rows[9][1].upper()), (904, rows[9][1].upper()), (904, rows[12][1]), (None, rows[3][1]), (None, "only here")]


def test_groups(spark):
    check(spark, documents())


def test_crowded_regions(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWD", 8)
    monkeypatch.setattr(minhash, "BLOCK_RUNS", 300)
    monkeypatch.setattr(minhash, "FEW_IDS", 0)
    check(spark, documents())


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
