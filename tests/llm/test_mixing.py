"""Targets, taken words and positions of a source mix."""

import pytest

from ledgerflow.llm.mixing import mix, training_order


def shared(sizes, weights, total, most):
    """Shares by weight; hands on the excess of full sources until none is above its limit."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), total * sum(sizes.values()), dict(weights)
    while open_:
        level = left / sum(open_.values())
        full = [s for s in open_ if level * open_[s] >= most * sizes[s]]
        if not full:
            return target | {s: level * w for s, w in open_.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_[s]
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 37), "a" if i % 3 else f"s{i % 7}") for i in range(600)]
    rows += [(601, None, "a"), (602, "x\x0by z", None), (603, "", "empty"), (7, "w " * 7, "a"), (7, "w " * 7, "a"), (None, "one two", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("x"))


def test_targets_and_taken_words(docs):
    rows = mix(docs, buckets=8).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.size for r in rows}[602] == 2
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = shared(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for s in names:
        own = [r for r in rows if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(want[s]) for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= 0.5
    assert all(0 <= r.taken <= 2 * r.size and (r.taken > 0) == bool(r.positions) for r in rows)


def test_curriculum_moves_between_sources(docs):
    rows = training_order(mix(docs, ramps=((1, 9), (9, 1)), weights=(1, 1), max_repeats=9)).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert all(0 <= r.position <= 1 for r in rows)
    early = [r for r in rows if r.source == "a" and r.position < 0.5]
    late = [r for r in rows if r.source == "a" and r.position >= 0.5]
    assert len(early) > 2 * len(late) or len(late) > 2 * len(early)


def test_empty_table(docs):
    assert mix(docs.limit(0)).count() == 0
