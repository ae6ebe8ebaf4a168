"""Rule counts equal a direct count; the fitted rules part good from bad documents."""

import random
import re
from collections import Counter

from ledgerflow.llm.quality_rules import judged


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            hit.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_counts_and_verdicts(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeéghi") for _ in range(rng.randint(3, 7)))
    good = [(i, " ".join(word() for _ in range(60)) + ".") for i in range(400)]
    bad = [(i, "\n".join(f"{word()}*** {word()} |" for _ in range(40))) for i in range(400, 440)]
    bad += [(i, f"{word().upper()}!! {word().upper()}!! {word().upper()}!! " * 20) for i in range(440, 480)]
    odd = [(500, None), (501, ""), (502, "a b\x0bc d e a b\rc d e\n\na\n a\na"), (503, "x " * 9), (504, "\U0001f600 <b>"), (3, good[3][1]), (None, "a b c")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in good + bad + odd], "doc_id long, text string, n_words string")
    rows = judged(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows), key=str)
    assert got == sorted(((i, *direct(t)) for i, t in good + bad + odd), key=str)
    verdict = {r.doc_id: r.good for r in rows}
    assert all(verdict[i] for i, _ in good) and not any(verdict[i] for i, _ in bad)
    assert judged(docs.limit(0)).count() == 0
