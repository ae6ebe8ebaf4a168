"""Find the faults of conversations and repair them with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns are kept, given the other role, deleted, or inserted
empty. The cheapest edits are a shortest path through a lattice of (turns read, last
role), found by the auction algorithm: a path grows along the arc that its last node's
price allows, or else that price rises and the path draws back. Once the prices have
settled, the arcs of all cheapest paths are tight, and following the tight ones by label
gives the least edits in alphabetical order.

Null roles and texts count as one space. Turns come in the order of their number (null
first), then role and text. A null conversation id is an id like any other; an empty
table gives no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
STATES = "-sua"  # nothing yet, or the last role's initial
FOLLOWING = (2, 2, 3, 2)  # the role that comes after each state, if not a system turn
ROLES = {"u": "user", "a": "assistant"}
SECTION = 16

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Auction:
    """Cheapest edits of one conversation, given as a letter for each turn.

    The letter is the role's initial, ``x`` for any other role, in capitals if the text is
    truncated, or ``-`` for a turn that must go. Node ``4 * i + q`` stands for i turns read
    and state q.
    """

    def __init__(self, turns: str):
        self.turns, self.end = turns, 4 * len(turns)
        self.price = [0] * (self.end + 4)
        self.settled = bytearray(self.end + 4)
        self.settled[self.end] = self.settled[self.end + 3] = 1

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(label, cost, next node) of every edit that is open at ``node``, by label."""
        i, state = divmod(node, 4)
        after = FOLLOWING[state]
        if node >= self.end:
            return [("I", INSERT, 4 * i + after)]
        arcs = [("D", DELETE, node + 4), ("I", INSERT, 4 * i + after)]
        turn = self.turns[i]
        if turn != "-":
            extra = TRUNCATED if turn.isupper() else 0
            own = STATES.find(turn.lower())
            if own == after or own == 1 and state == 0:
                arcs.append(("K", KEEP + extra, 4 * i + 4 + own))
            arcs.append(("R", REROLE + extra, 4 * i + 4 + after))
        return arcs

    def settle(self, start: int) -> None:
        """Raise prices until a path from ``start`` reaches a node whose price is its distance to the end."""
        path = [start]
        while not self.settled[path[-1]]:
            node = path[-1]
            least, best = min((cost + self.price[to], to) for _, cost, to in self.arcs(node))
            if self.price[node] < least:
                self.price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            self.settled[node] = 1

    def edits(self) -> tuple[int, str]:
        """The least cost, and the first of its edit sequences in alphabetical order."""
        # From the end, a section at a time, so that the work grows with the number of turns.
        above = len(self.turns)
        self.settle(self.end + 1), self.settle(self.end + 2)
        for row in range(above - SECTION, 0, -SECTION):
            self._section(row, above)
            above = row
        self._section(0, above, states=1)
        node, audit = 0, []
        while node not in (self.end, self.end + 3):
            for label, cost, to in self.arcs(node):
                if self.price[node] == cost + self.price[to]:
                    self.settle(to)
                    if self.price[node] == cost + self.price[to]:
                        break
            audit.append(label)
            node = to
        return self.price[0], "".join(audit)

    def _section(self, row: int, above: int, states: int = 4) -> None:
        """Settle ``row``, given that row ``above`` is settled; no price in between is below the least there."""
        low = min(self.price[4 * above : 4 * above + 4])
        self.price[4 * row : 4 * above] = [low] * (4 * (above - row))
        for state in range(states):
            self.settle(4 * row + state)


@lru_cache(1 << 14)
def _short_edits(turns: str) -> tuple[int, str]:
    return Auction(turns).edits()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and labels (Delete, Insert, Keep, Rerole) of the cheapest edits; see ``Auction``."""
    return _short_edits(turns) if len(turns) <= 64 else Auction(turns).edits()


def _ordered(turns: DataFrame, *more: str) -> DataFrame:
    """Each conversation in one task, in order; only a batch of its rows is in memory at once."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *more, F.col("turn").asc_nulls_first(), "role", "head", "digest")


def _prepared(turns: DataFrame) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 64), "digest": F.unhex(F.md5("text"))})


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns
    count once, by their first fault; ``illegal`` counts neighbours whose roles may not
    follow one another. Texts stay where they are: only their digests are shuffled, and
    equal turns are counted before that.
    """
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    state = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "whole").otherwise("truncated")
    counted = _prepared(turns).withColumn("state", state).groupBy("conv_id", "turn", "role", "head", "digest", "state").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = counted.withColumn("new", F.row_number().over(earlier) == 1)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, []

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            counts = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
            out = pa.RecordBatch.from_pylist(found, pa.schema([("conv_id", kind), *counts, ("audit", pa.string())]))
            found.clear()
            return out

        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, turn, role, state, new, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv != current.conv:
                    if current:
                        found.append(current.result())
                    current = _Faults(conv)
                current.add(turn, role[:1], state, new, n)
            yield flush(kind)
        if current:
            found.append(current.result())
            yield flush(kind)

    ordered = _ordered(marked).select("conv_id", "turn", "role", "state", "new", "n")
    return ordered.mapInArrow(report, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


class _Faults:
    """Faults of one conversation, counted turn by turn."""

    def __init__(self, conv: object):
        self.conv, self.letters = conv, []
        self.low = self.high = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, initial: str, state: str, new: bool, n: int) -> None:
        """``n`` equal turns in a row."""
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.numbers += turn != self.high
            self.high = turn
        self.illegal += n - 1
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        fresh = int(new and state != "blank")
        self.blank += n if state == "blank" else 0
        self.duplicate += 0 if state == "blank" else n - fresh
        if fresh:
            self.truncated += state == "truncated"
            letter = initial if initial and initial in "sua" else "x"
            self.letters.append(letter.upper() if state == "truncated" else letter)
        self.letters.append("-" * (n - fresh))

    def result(self) -> dict[str, object]:
        cost, audit = cheapest_edits("".join(self.letters))
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return dict(conv_id=self.conv, gaps=gaps, blank=self.blank, duplicate=self.duplicate, truncated=self.truncated, illegal=self.illegal, cost=cost, audit=audit)


def repaired(turns: DataFrame) -> DataFrame:
    """Every conversation's ``report`` (place 0), then its repaired turns (places from 1).

    The rows of a conversation follow one another within a partition. Extra columns of
    ``turns`` are left out, since inserted turns have none.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    reports = audits(turns)
    report = F.struct(*[c for c in reports.columns if c != "conv_id"])
    rows = _prepared(turns).unionByName(reports.select("conv_id", report.alias("report")), allowMissingColumns=True)
    ordered = _ordered(rows.withColumn("follows", F.col("report").isNull()), "follows").select("conv_id", "report.audit", "role", "text", "report")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, state = "", 0, 0, "-"
        for batch in batches:
            out: list[tuple[int, int, str | None, str | None]] = []
            for row, (audit, role, text) in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True)):
                if audit is not None:
                    edits, at, place, state = audit, 0, 0, "-"
                    out.append((row, 0, None, None))
                else:
                    label, at = edits[at], at + 1
                    if label != "D":
                        state = role[:1] if label == "K" else STATES[FOLLOWING[STATES.index(state)]]
                        place += 1
                        out.append((row, place, role if label == "K" else ROLES[state], text))
                while edits[at : at + 1] == "I":
                    state = STATES[FOLLOWING[STATES.index(state)]]
                    at, place = at + 1, place + 1
                    out.append((row, place, ROLES[state], ""))
            rows, places, roles, texts = zip(*out, strict=True) if out else ((), (), (), ())
            rows = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(rows), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string()), batch.column(4).take(rows)]
            yield pa.record_batch(columns, names=["conv_id", "place", "role", "text", "report"])

    report_type = reports.select(report.alias("report")).schema["report"].dataType.simpleString()
    return ordered.mapInArrow(edit, f"conv_id {kind}, place long, role string, text string, report {report_type}")


def digests(repaired: DataFrame) -> DataFrame:
    """Each conversation's report and the SHA-256 of its repaired ``role:text`` turns, one a line.

    ``repaired`` must be as the function of that name returns it: the hash runs along its rows.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    report = repaired.schema["report"].dataType

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, running = None, None
        for batch in batches:
            places, roles, texts = (batch.column(k).to_pylist() for k in (1, 2, 3))
            first = [i for i, place in enumerate(places) if place == 0]
            heads, sums = batch.select([0, 4]).take(pa.array(first, pa.int64())), []
            for place, role, text in zip(places, roles, texts, strict=True):
                if place == 0:
                    if running:
                        sums.append(running.hexdigest())
                    running = hashlib.sha256()
                else:
                    running.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            # The last conversation may go on in the next batch.
            known = pa.Table.from_batches([heads] if held is None else [*held.to_batches(), heads])
            yield from known.slice(0, len(sums)).append_column("sha256", pa.array(sums, pa.string())).combine_chunks().to_batches()
            held = known.slice(len(sums))
        if running:
            yield from held.append_column("sha256", pa.array([running.hexdigest()])).combine_chunks().to_batches()

    found = repaired.mapInArrow(hash_all, f"conv_id {kind}, report {report.simpleString()}, sha256 string")
    return found.select("conv_id", "report.*", F.col("sha256").alias("repaired_sha256"))
