"""Votes of labelled texts on texts that took no part in the fit."""

import random

import numpy as np

from ledgerflow.llm.neighbours import fit, quality_scores, term_matrix


def test_votes_equal_a_plain_search_and_part_good_from_bad(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéf") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = lambda: rng.choice([lambda: " | ".join(word() for _ in range(50)), lambda: " ".join([word()] * 9 + [word()] * 9), lambda: good().upper() + "!!"])()
    labels = [int(i % 5 > 0) for i in range(500)]
    texts = [(good() if y else bad()).encode() for y in labels]
    model = fit(texts, labels)
    new = [(i, good() if i % 2 else bad(), "x") for i in range(60)]
    docs = spark.createDataFrame([*new, (100, None, "x"), (101, "", "x"), (1, new[1][1], "x")], "doc_id long, text string, score string")
    rows = quality_scores(docs, model).collect()
    assert len(rows) == 63 and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert all((score[i] > 0.5) == bool(i % 2) for i, _, _ in new)
    latent = model.latent(term_matrix([new[3][1].encode()]))[0]
    near = sorted(zip((model.vectors @ latent).tolist(), labels, strict=True), reverse=True)[:15]
    weights = [1 / (1.001 - min(1, max(0, c))) for c, _ in near]
    assert np.isclose(score[3], sum(w * y for w, (_, y) in zip(weights, near, strict=True)) / sum(weights), atol=1e-2)
    assert quality_scores(docs.limit(0), model).count() == 0
    assert [r.score for r in quality_scores(docs.limit(1), fit([], [])).collect()] == [0.5]
