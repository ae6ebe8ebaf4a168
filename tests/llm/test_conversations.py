"""Conversation repair against an exhaustive search and a direct count of the faults."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from ledgerflow.llm.conversations import cheapest_edits, digests, repaired

NAMES = {"u": "user", "a": "assistant"}


def search(turns):
    """Least (cost, labels) by best-first search; ``turns`` are (initial, truncated, must go)."""
    heap = [(0, "", 0, "")]
    done = set()
    while True:
        cost, labels, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, labels
        if (i, last) in done:
            continue
        done.add((i, last))
        after = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, labels + "I", i, after))
        if i < len(turns):
            initial, truncated, gone = turns[i]
            heapq.heappush(heap, (cost + 3, labels + "D", i + 1, last))
            if not gone:
                heapq.heappush(heap, (cost + 2 + truncated, labels + "R", i + 1, after))
                if initial == after or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost + truncated, labels + "K", i + 1, initial))


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    for n in [*range(9)] * 60 + [15, 16, 17, 33, 70, 200]:
        letters = "".join(rng.choice("uuaasxUAS-") for _ in range(n))
        turns = [(c.lower(), c.isupper(), c == "-") for c in letters]
        assert cheapest_edits(letters) == search(turns), letters


def expected(turns):
    """Report and hash of one conversation's ordered (turn, role, text)."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, states = set(), defaultdict(int), []
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        states.append((role[:1], fault == "truncated", fault in ("blank", "duplicate")))
    cost, audit = search(states)
    out, rest, last = [], iter(turns), ""
    for label in audit:
        _, role, text = next(rest) if label != "I" else (None, "", "")
        if label != "D":
            last = role[:1] if label == "K" else "a" if last == "u" else "u"
            out.append(f"{role if label == 'K' else NAMES[last]}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(states, states[1:], strict=False))
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_reports_and_repaired_turns(spark):
    # The turns are made up for the test.
    rng = random.Random(2)
    texts = ["Hi.", "Why?", "no end", "", " \n", None, "Yes!\t", "é", "long " * 300 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randint(1, 9)):
            row = (conv, rng.choice([turn, turn, turn, None, turn + 3]), rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2, 3])
    rows += [(99, i, rng.choice(roles[:2]), f"turn {i}.") for i in range(3000)]
    by_conv = defaultdict(list)
    for conv, *row in rows:
        by_conv[conv].append(tuple(row))
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, place string").repartition(5)
    result = repaired(turns)
    got = {r.conv_id: tuple(r)[1:] for r in digests(result).collect()}
    assert got == {conv: expected(turns) for conv, turns in by_conv.items()}
    kept = defaultdict(str)
    for r in result.where("place > 0").orderBy("place").collect():
        kept[r.conv_id] += r.role[0]
    assert all(re.fullmatch("s?(ua)+", roles) for roles in kept.values())
    assert digests(repaired(turns.limit(0))).count() == 0
