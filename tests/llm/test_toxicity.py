"""The tagger against enumeration of all taggings, and on made-up mild insults it never saw in that form."""

import itertools
import random

import numpy as np

from ledgerflow.llm.sequences import Lanes
from ledgerflow.llm.toxicity import marginals, sections, toxic_spans, train


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 2])
    emission, move = rng.normal(size=11), rng.normal(size=(2, 2))
    p, moves = marginals(emission, Lanes(lengths, 2), move)
    want, expected, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, marked, m = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=int(n)):
            steps = list(itertools.pairwise(tags))
            weight = np.exp(np.dot(tags, emission[start : start + n]) + sum(move[s] for s in steps))
            total, marked = total + weight, marked + weight * np.array(tags)
            for s in steps:
                m[s] += weight
        want, expected, start = [*want, *(marked / total)], expected + m / total, start + n
    assert np.allclose(p, want) and np.allclose(moves, expected)


def test_sections_cover_whole_texts():
    assert sections(np.array([0, 5, 4, 0, 1, 9]), 4).tolist() == [4, 1, 4, 1, 4, 4, 1]
    assert sections(np.array([0, 0]), 4).tolist() == []


def test_finds_toxic_words_and_offsets(spark):
    rng = random.Random(5)
    plain = ["sun", "tree", "Väter", "walks", "over", "the", "hill", "gnome", "and", "sea"]
    text = lambda bad: " ".join(f"{rng.choice(plain)}{rng.randint(0, 99)}" if rng.random() < 0.9 or not bad else f"dunce{rng.choice('abcdefgh')}" for _ in range(60))
    labels = [int(i % 6 == 0) for i in range(400)]
    tagger = train([text(y).encode() for y in labels], labels)
    rows = [(1, "Ä walk, Duncexyz!! dunceb the end", "x"), (2, "the sea and the sun", "x"), (3, None, "x"), (4, "", "x"), (2, "the sea and the sun", "x"), (5, "sea " * 30_000 + "duncea", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = toxic_spans(docs, tagger).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 2, 3, 4, 5]
    found = {r.doc_id: r for r in got}
    assert [(s.start, s.end) for s in found[1].spans] == [(8, 16), (19, 25)] or [(s.start, s.end) for s in found[1].spans] == [(8, 25)]
    assert [(s.start, s.end) for s in found[5].spans] == [(120_000, 120_006)]
    assert found[1].score > 0.5 > found[2].score and found[3].score < 0.5 and found[4].score < 0.5
    assert toxic_spans(docs.limit(0), tagger).count() == 0
    assert train([], []).bias < 0 and train([b"a"], [1]).bias < 0
