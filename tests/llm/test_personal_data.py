"""Personal data by pattern and by association. All values are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm.personal_data import KINDS, entities, find_personal_data, find_values, passes_luhn, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [(*m.span(), k) for k in KINDS for m in re.finditer(PATTERNS[k], text) if valid(k, m[0])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def test_values_equal_the_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "+", "-", " ", "1", "25", "0", "(", ")", "é", "x@y.z", "4111 1111 1111 1111", "10.0.0.1", "+1 (555) 010-9999", "%"]
    for _ in range(30_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert find_values(text) == plain(text), text
    assert find_values("4111111111111111") == [(0, 16, "card")]
    assert find_values("1" * 200_000 + " " + "a" * 200_000 + "@") == []


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    noise = lambda n: " ".join(rng.choice(["the", "of", "sun", "tree", "road", "sea", "cat", "dog"]) for _ in range(n))
    rows = [(i, f"{noise(30)} Zorblatt {noise(2)} kim@example.org {noise(30)}", "s") for i in range(6)]
    rows += [(i, f"copy Quux lee@example.org {noise(0)}", "s") for i in range(10, 16)]
    rows += [(i, noise(200), None) for i in range(20, 60)] + [(60, None, None), (61, "", "s"), (0, rows[0][1], "s"), (None, "é +1 555 010 9999", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, base string")


def test_words_that_reveal_a_value(docs):
    rows = find_personal_data(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.revealing}
    assert {w for _, w in words} == {"Zorblatt"}  # common words and words of mere copies stay
    assert {d for d, _ in words} == set(range(6))
    assert [(s.start, s.end, s.kind) for r in rows if r.doc_id is None for s in r.base] == [(2, 17, "phone")]


def test_sanitised_texts(docs):
    rows = {r.doc_id: r for r in sanitised(docs).collect()}
    assert sanitised(docs).count() == docs.count()
    assert "Zorblatt" not in rows[0].text and "kim" not in rows[0].text and "[EMAIL]" in rows[0].text
    assert rows[None].text == "é [PHONE]" and rows[60].text is None and rows[61].text == ""
    before = {r.doc_id: r for r in docs.collect()}
    assert rows[30] == before[30]


def test_a_revealing_word_goes_wherever_it_stands(spark, docs):
    apart = [(70, "the road to zorblatt, and the sea", "s"), (0, "the sun " * 20 + "é Zorblatt kim@example.org", "s")]
    more = docs.union(spark.createDataFrame(apart, docs.schema))
    found = [(r.doc_id, s.start, s.end) for r in find_personal_data(more).collect() for s in r.revealing]
    assert len(found) == 9 and {(70, 12, 20), (0, 162, 170)} < set(found)
    clean = {r.text for r in sanitised(more).where("doc_id = 70").collect()}
    assert len(clean) == 1 and "zorblatt" not in clean.pop()


def test_long_words_beside_a_value_stay_whole(spark):
    rng = random.Random(3)
    noise = lambda: " ".join(rng.choice(["sun", "tree", "road", "sea", "cat", "dog"]) for _ in range(60))
    before, after = "x" * 900, "é" * 700
    rows = [(i, f"{noise()} {before} {noise()[:9]} kim@example.org the {after} {noise()}") for i in range(40)]
    rows += [(i, f"{noise()} {noise()} {noise()}") for i in range(40, 200)]
    texts = dict(rows)
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    words = [texts[r.doc_id][s.start : s.end] for r in found for s in r.revealing]
    assert words.count(before) == words.count(after) == 40


def disclosed(texts, reach=8):
    """Per word, the greatest share of an entity's information that it gives, by a direct count."""
    near, context, total = {}, {}, Counter()
    for text in texts:
        words = [(m.start(), m.end(), m[0].lower()) for m in re.finditer("[A-Za-z0-9]+", text)]
        values = plain(text)
        own = {i for i, (a, b, _) in enumerate(words) for s, e, _ in values if a < e and b > s}
        total.update(w for *_, w in words)
        for s, e, kind in values:
            before, after = [i for i, (_, b, _) in enumerate(words) if b <= s], [i for i, (a, *_) in enumerate(words) if a >= e]
            around = before[-reach:] + after[:reach]
            for entity in entities(kind, text[s:e]):
                for i in set(around) - own:
                    near.setdefault((entity, words[i][2]), set()).add((text, i))
                    context.setdefault((entity, words[i][2]), set()).add(tuple(words[j][2] for j in around))
    size, found = Counter(), {}
    for (entity, _), places in near.items():
        size[entity] += len(places)
    for (entity, word), places in near.items():
        p = size[entity] / total.total()
        if p < 1 and len(context[entity, word]) >= 3:
            found[word] = max(found.get(word, -9), 1 - math.log(len(places) / total[word]) / math.log(p))
    return found


def test_disclosure_equals_a_direct_count(spark):
    rng = random.Random(4)
    noise = lambda n: " ".join(rng.choice("sun tree road sea cat dog".split()) + str(rng.randint(0, 9)) for _ in range(n))
    # The address stands on both sides of the word, but in half of the word's places only.
    texts = [f"{noise(90)} jo@a.example {noise(3)} report {noise(3)} jo@a.example {noise(60)}" for _ in range(10)]
    texts += [f"{noise(90)} report {noise(90)}" for _ in range(10)]
    # People of one domain share a word, though each of them occurs once.
    texts += [f"{noise(90)} Zenith {noise(2)} p{i}@acme.example {noise(60)}" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = disclosed(texts)
    assert want["zenith"] == 1 and want["report"] < 0.9
    for least in (0.5, 0.8, 0.95):
        rows = find_personal_data(docs, generalise=least, remove=0.95).collect()
        got = {(texts[r.doc_id][s.start : s.end].lower(), s.kind) for r in rows for s in r.revealing}
        assert got == {(w, "remove" if x >= 0.95 else "generalise") for w, x in want.items() if x >= least}


def test_few_words_in_all(spark):
    texts = [f"to jo@a.example {w}" for w in "abcde"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert disclosed(texts) == {"to": 1}
    assert [(s.start, s.end, s.kind) for r in rows for s in r.revealing] == [(0, 2, "remove")] * 5


def test_empty_table(docs):
    assert find_personal_data(docs.limit(0)).count() == 0
    assert sanitised(docs.limit(0)).count() == 0
