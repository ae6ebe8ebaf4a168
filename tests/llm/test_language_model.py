"""The recurrent model: gradients, whole-text scores and base counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm.language_model import Network, Shape, score_texts, train, train_and_score


def test_gradient_equals_differences():
    shape = Shape(hidden=3, classes=2, members=3, window=50)
    rng = np.random.default_rng(0)
    flat = rng.normal(0, 0.5, shape.size)
    symbols, lengths = rng.integers(0, 7, 12), np.array([5, 1, 6])
    network = Network(shape, flat)
    from ledgerflow.llm.sequences import Lanes

    side = Lanes(lengths, 2)
    target = side.lay(symbols, -1)
    given = np.concatenate((np.ones((1, target.shape[1]), int), np.maximum(target[:-1], 0)))
    given[side.first] = 1
    going = (~side.first).astype(np.float32)
    places = np.flatnonzero(target.ravel() >= 0)
    places = places[np.argsort(shape.group(target.ravel()[places]), kind="stable")]

    def total():
        kept = network.forward(given, going, np.zeros((3, target.shape[1]), np.float32))
        return kept, kept[1].transpose(0, 2, 1).reshape(-1, 3)[places], target.ravel()[places]

    gradient = np.zeros(shape.size)
    parts = shape.parts(gradient)
    kept, *rows = total()
    _, back = network.output(*rows, parts)
    whole = np.zeros((target.size, 3))
    whole[places] = back
    network.backward(given, going, kept, whole.reshape(*target.shape, 3).transpose(0, 2, 1).copy(), parts)
    for i in rng.choice(shape.size, 60, replace=False):
        old = flat[i]
        flat[i] = old + 1e-2
        up = network.output(*total()[1:])[0].sum(dtype=float)
        flat[i] = old - 1e-2
        down = network.output(*total()[1:])[0].sum(dtype=float)
        flat[i] = old
        assert gradient[i] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_state_is_carried_across_windows():
    rng = np.random.default_rng(1)
    symbols, lengths = rng.integers(0, 7, 200), np.array([150, 50])
    runs = []
    for window in (7, 500):
        shape = Shape(hidden=4, classes=2, members=3, window=window)
        runs.append(Network(shape, np.random.default_rng(2).normal(0, 0.5, shape.size).astype(np.float32)).run(symbols, lengths, 2))
    assert np.allclose(*runs, atol=1e-4)


def test_scores(spark):
    rng = random.Random(1)

    def text():
        own = rng.choice(["abc", "xyz"])
        return " ".join(rng.choice(own) * rng.randint(1, 3) + (str(rng.randint(0, 400)) if rng.random() < 0.1 else "") for _ in range(40))

    rows = [(i, text(), "x") for i in range(600)]
    new = [(i, text(), "x") for i in range(1000, 1040)] + [(1, None, "x"), (2, "", "x"), (3, "A never-seen b", "x"), (3, "A never-seen b", "x")]
    model, counts = train(spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(2), shape=Shape(8, 5, 5, 16), common=60, lanes=16, rate=0.02)
    got = score_texts(spark.createDataFrame(new, "doc_id long, text string, n string"), model, counts).collect()
    seen = Counter(w for _, t, _ in rows for w in [*t.lower().split(), None])
    n, v = sum(seen.values()), len(seen)
    assert model.tokens == n and len(got) == len(new)
    want = {}
    for i, t, _ in new:
        tokens = [*(t or "").lower().split(), None]
        want[i] = (len(tokens), sum(seen[w] > 0 for w in tokens), sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
    for r in got:
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2] and r.base_score == pytest.approx(want[r.doc_id][2])
    fresh = [r for r in got if r.doc_id >= 1000]
    assert sum(r.score for r in fresh) > 0.9 * sum(r.base_score for r in fresh)  # both are negative
    empty, none = train(spark.createDataFrame([], "text string"))
    assert score_texts(spark.createDataFrame(new[:2], "doc_id long, text string, n string"), empty, none).count() == 2


def test_context_tells_rare_words_apart(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(words[(i + k) % 30] for k in range(60))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    for common in (10, 100):  # with words looked up in the table, and with all of them in the model
        model, rest = train(docs, shape=Shape(16, 1, 2, 16), common=common, lanes=16, rate=0.02)
        r = score_texts(docs.limit(20), model, rest).groupBy().sum("score", "base_score").first()
        assert r[0] > 0.6 * r[1]  # both are negative


def test_one_encoding_serves_training_and_scores(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(30)), i % 4 > 0 if i % 7 else None) for i in range(200)] + [(200, None, True), (3, "", False)]
    docs = spark.createDataFrame(rows, "id long, body string, learns boolean").repartition(1).cache()
    options = {"shape": Shape(8, 5, 5, 16), "common": 60, "lanes": 16, "rate": 0.02}
    model, scores = train_and_score(docs, docs.learns, "id", "body", **options)
    apart, rest = train(docs.where("learns"), "body", **options)
    assert (model.tokens, model.distinct) == (apart.tokens, apart.distinct)
    by_id = lambda found: sorted(tuple(r) for r in found.collect())
    got, want = by_id(scores), by_id(score_texts(docs, apart, rest, "id", "body"))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])
    # Texts come to the network in another order, so only the whole is compared.
    assert sum(r[4] for r in got) == pytest.approx(sum(r[4] for r in want), rel=0.01)
