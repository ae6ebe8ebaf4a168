"""A gated recurrent language model that scores whole texts.

Word counts come from the whole training corpus, and every word in it has a symbol of
its own. The most common words have their own vectors. All others are numbered by
frequency, and the digits of a word's number have vectors that it shares with other
words; the base of the digits follows the number of distinct words.
Every partition of the corpus trains its own copy of the network, and the copies are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.sequences import Lanes, sums
from ledgerflow.llm.words import slices, term_counts, utf8, word_keys
from ledgerflow.session import checkpointed, new_run_dir

GROUPS = 16
COPY_TOKENS = 4_000_000
OTHER, END = 0, 1  # the symbol of all words that the training texts don't have, and of a text's end


@dataclass(frozen=True)
class Shape:
    """Sizes of the network: ``OTHER`` with the rare words is one group, beside ``classes`` groups of ``members``.

    Rare words have the symbols from ``symbols`` on, numbers of up to ``places`` digits to the ``base``.
    """

    hidden: int = 16
    classes: int = 32
    members: int = 32
    window: int = 32
    base: int = 0
    places: int = 5

    @property
    def symbols(self) -> int:
        return self.classes * self.members + 1

    def group(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.symbols, (symbols + (self.members - 1)) // self.members, 0).astype(np.int16)

    def digits(self, symbols: np.ndarray) -> np.ndarray:
        """The digits of rare words by place, the highest first."""
        number = symbols.astype(np.int32) - self.symbols
        out = np.empty((self.places, len(number)), np.int32)
        for k in reversed(range(self.places)):
            higher = number // self.base
            np.subtract(number, higher * self.base, out=out[k])
            number = higher
        return out

    def marks(self, digits: np.ndarray) -> np.ndarray:
        """By place and value, a 1 for each word with that digit, so that sums by digit are matrix products."""
        return _marks(digits, self.base)

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of one flat array: input table, recurrent weights, class and member outputs; inputs, outputs and followers of digits."""
        h, c, m, b, d = self.hidden, self.classes, self.members, self.base, self.places
        out, at = {}, 0
        for name, shape in {"table": (self.symbols, 3 * h), "again": (3 * h, h), "group": (h + 1, c + 1), "member": (c, h + 1, m), "given": (d, b, 3 * h), "digit": (d, h + 1, b), "after": (d - 1, b, h)}.items():
            n = int(np.prod(shape))
            out[name], at = flat[at : at + n].reshape(shape), at + n
        return out

    @property
    def size(self) -> int:
        h, d = self.hidden, self.places
        return self.symbols * 3 * h + 3 * h * h + (h + 1) * (self.classes + 1) + self.classes * (h + 1) * self.members + self.base * (3 * d * h + d * (h + 1) + (d - 1) * h)


def _marks(at: np.ndarray, values: int) -> np.ndarray:
    """For each row of ``at``, a 1 in the row of each value and the column that holds it."""
    out = np.zeros((len(at), values, at.shape[1]), np.float32)
    columns = np.arange(at.shape[1])
    for marks, row in zip(out, at):
        marks[row, columns] = 1
    return out


def _softmax(x: np.ndarray, at: np.ndarray, weights: np.ndarray, edges: list[int], usual: np.ndarray | None = None, gradient: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the row ``at`` for each column of ``x``, and how it changes with ``x`` if a gradient is asked for.

    The columns between two ``edges`` have their own ``weights`` and ``gradient``. ``usual`` is added to the logits.
    States lie between -1 and 1, so exponents of the logits don't overflow.
    """
    pieces = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    logits, columns = np.empty((weights.shape[2], len(at)), np.float32), np.arange(len(at))
    for k, own in pieces:
        np.matmul(weights[k].T, x[:, own], out=logits[:, own])
    if usual is not None:
        logits += usual
    score = logits[at, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    score -= np.log(total)
    if gradient is None:
        return score, None
    logits *= -1 / total
    logits[at, columns] = 1 - np.exp(score)
    back = np.empty_like(x)
    for k, own in pieces:
        gradient[k] += x[:, own] @ logits[:, own].T
        np.matmul(weights[k], logits[:, own], out=back[:, own])
    return score, back


class Network:
    """Gated recurrent units with a class-factored softmax: first the word's group, then the word or its digits.

    ``totals`` are the occurrences of rare words by all digits but the last. Words that differ
    in the last digit only are about equally frequent.

    Within a window, arrays are laid out by step, unit and lane, so that numpy runs along the lanes.
    """

    def __init__(self, shape: Shape, flat: np.ndarray, totals: np.ndarray | None = None):
        self.shape, self.flat, self.p = shape, flat, shape.parts(flat)
        totals = np.ones(shape.base ** (shape.places - 1)) if totals is None else totals
        share = np.maximum(totals / max(1, totals.sum()), 1e-20)
        # For each digit but the last, how frequent its values are after the digits before it.
        self.usual: list[np.ndarray] = []
        while len(share) > 1:
            share = share.reshape(-1, shape.base)
            self.usual.insert(0, np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32))
            share = share.sum(axis=1)

    def inputs(self, symbols: np.ndarray) -> np.ndarray:
        """What each symbol gives to the gates."""
        flat = symbols.ravel()
        gates = self.p["table"].take(np.where(flat < self.shape.symbols, flat, OTHER), axis=0)
        rare = np.flatnonzero(flat >= self.shape.symbols)
        if len(rare):
            first, *others = zip(self.p["given"], self.shape.digits(flat[rare]))
            added = first[0].take(first[1], axis=0)
            for given, digit in others:
                added += given.take(digit, axis=0)
            gates[rare] += added
        return gates.reshape(*symbols.shape, -1)

    def forward(self, symbols: np.ndarray, going: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """States before and after each step, the gates with the new states, and what the states before gave them.

        ``symbols`` are the inputs. A text's first step, where ``going`` is 0, starts from zero.
        """
        n, again = self.shape.hidden, self.p["again"].astype(np.float32)
        gates = np.ascontiguousarray(self.inputs(symbols).transpose(0, 2, 1))
        # The logistic function of x is (1 + tanh(x / 2)) / 2.
        gates[:, : 2 * n] *= 0.5
        again[: 2 * n] *= 0.5
        inner, starts = np.empty_like(gates), (going == 0).any(axis=1)
        before, after = (np.empty((len(symbols), *h.shape), np.float32) for _ in range(2))
        reset = np.empty_like(before[0])
        steps = zip(before, after, inner, inner[:, : 2 * n], inner[:, 2 * n :], gates[:, : 2 * n], gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :])
        for t, (old, kept, back, back_gate, back_new, gate, z, r, new) in enumerate(steps):
            old[:] = h
            if starts[t]:
                old *= going[t]
            np.matmul(again, old, out=back)
            gate += back_gate
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            new += np.multiply(r, back_new, out=reset)
            np.tanh(new, out=new)
            np.subtract(old, new, out=kept)
            kept *= z
            kept += new
            h = kept
        return before, after, gates, inner[:, 2 * n :]

    def output(self, states: np.ndarray, wanted: np.ndarray, gradient: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each ``wanted`` symbol, and how it changes with the state if a gradient is asked for.

        ``wanted`` is sorted by group, and ``states`` has a row for each. Within, each has a column.
        """
        n, group, learns = self.shape.hidden, self.shape.group(wanted), gradient is not None
        x = np.ones((n + 1, len(wanted)), np.float32)
        x[:n] = states.T
        edges = np.searchsorted(group, np.arange(1, self.shape.classes + 2)).tolist()
        score, back = np.empty(len(wanted), np.float32), np.empty_like(x) if learns else None
        for start in range(0, len(wanted), 1000):
            own = slice(start, start + 1000)
            score[own], change = _softmax(x[:, own], group[own], self.p["group"][None], [0, len(group[own])], None, gradient["group"][None] if learns else None)
            if learns:
                back[:, own] = change
        common = slice(edges[0], None)
        log, change = _softmax(x[:, common], (wanted[common] - 1) % self.shape.members, self.p["member"], [e - edges[0] for e in edges], None, gradient["member"] if learns else None)
        score[common] += log
        if learns:
            back[:, common] += change
        rare = np.flatnonzero(wanted[: edges[0]] >= self.shape.symbols)
        for start in range(0, len(rare), 4096):
            at = rare[start : start + 4096]
            # A slice is faster than a list of places, and rare words mostly stand together.
            together = at[-1] - at[0] + 1 == len(at)
            self._digits(x, wanted, slice(at[0], at[-1] + 1) if together else at, score, back, gradient)
        return score, back[:n].T if learns else None

    def _digits(self, states: np.ndarray, wanted: np.ndarray, at: np.ndarray | slice, score: np.ndarray, back: np.ndarray | None, gradient: dict[str, np.ndarray] | None) -> None:
        """Adds to the scores, and to what changes with the states, the digits of the rare words ``at``."""
        digits, x, changes = self.shape.digits(wanted[at]), states[:, at].copy(), []
        marks, before, log = self.shape.marks(digits), np.zeros(1, np.int32), 0
        for k, digit in enumerate(digits):
            if k:
                x[:-1] += self.p["after"][k - 1].T @ marks[k - 1]
            usual = None
            if k < len(self.usual):
                usual = self.usual[k].take(before, axis=0).T
                before = before * self.shape.base + digit
            own, change = _softmax(x, digit, self.p["digit"][k : k + 1], [0, len(digit)], usual, None if gradient is None else gradient["digit"][k : k + 1])
            log += own
            changes.append(change)
        score[at] += log
        if gradient is not None:
            later = changes.pop()
            for k in reversed(range(len(changes))):
                gradient["after"][k] += marks[k] @ later[:-1].T
                later += changes[k]
            back[:, at] += later

    def backward(self, symbols: np.ndarray, going: np.ndarray, kept: tuple[np.ndarray, ...], back: np.ndarray, gradient: dict[str, np.ndarray]) -> None:
        """Adds the gradient through the steps of one window; it isn't carried further back. ``back`` is changed."""
        n, starts = self.shape.hidden, (going == 0).any(axis=1)
        before, _, gates, inner = kept
        z, r, new = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        # How the two gates, the part of the old state in the new one, and the old state itself change with the state after a step.
        change = np.empty((len(gates), 4, *z.shape[1:]), np.float32)
        again = np.concatenate((self.p["again"].T, np.eye(n)), axis=1, dtype=np.float32)
        closed = 1 - z
        slope = new * new
        np.subtract(1, slope, out=slope)
        slope *= closed
        closed *= z
        np.subtract(before, new, out=change[:, 0])
        change[:, 0] *= closed
        np.multiply(slope, r, out=change[:, 2])
        np.subtract(1, r, out=closed)
        closed *= inner
        np.multiply(closed, change[:, 2], out=change[:, 1])
        change[:, 3] = z
        carried, through = np.zeros_like(back[0]), change.reshape(len(gates), 4 * n, -1)
        for d, parts, rows, start, goes in zip(back[::-1], change[::-1], through[::-1], starts[::-1], going[::-1]):
            d += carried
            parts *= d
            np.matmul(again, rows, out=carried)
            if start:
                carried *= goes
        through = through[:, : 3 * n]
        gradient["again"] += (through @ before.transpose(0, 2, 1)).sum(axis=0)
        np.multiply(back, slope, out=through[:, 2 * n :])
        self._add_inputs(symbols.ravel(), through.transpose(0, 2, 1).reshape(-1, 3 * n), gradient)

    def _add_inputs(self, symbols: np.ndarray, rows: np.ndarray, gradient: dict[str, np.ndarray]) -> None:
        """Adds each symbol's row to the gradient of its vectors."""
        group, size = self.shape.group(symbols), self.shape.members
        order = np.argsort(group, kind="stable")
        symbols, rows = symbols[order], rows.take(order, axis=0)
        edges = np.searchsorted(group[order], np.arange(1, self.shape.classes + 2)).tolist()
        gradient["table"][OTHER] += rows[: edges[0]].sum(axis=0)
        members = _marks((symbols[None, edges[0] :] - 1) % size, size)[0]
        for c, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                gradient["table"][1 + c * size : 1 + (c + 1) * size] += members[:, a - edges[0] : b - edges[0]] @ rows[a:b]
        rare = np.flatnonzero(symbols[: edges[0]] >= self.shape.symbols)
        if len(rare):
            marks = self.shape.marks(self.shape.digits(symbols[rare]))
            gradient["given"].reshape(-1, rows.shape[1])[:] += marks.reshape(-1, len(rare)) @ rows[rare]

    def run(self, symbols: np.ndarray, lengths: np.ndarray, lanes: int, rate: float = 0.0) -> np.ndarray:
        """Log-probability of every symbol of the texts, each ending in ``END``.

        Windows follow one another with the state carried over, so a text is scored as a
        whole. With a ``rate`` the weights are also trained (Adam), window by window.
        """
        side, n, w = Lanes(lengths, lanes), self.shape.hidden, self.shape.window
        target = side.lay(symbols.astype(np.int32), -1)
        given = np.concatenate((np.full((1, target.shape[1]), END, np.int32), np.maximum(target[:-1], 0)))
        given[side.first] = END
        going, scores = (~side.first).astype(np.float32), np.zeros(target.shape, np.float32)
        h = np.zeros((n, target.shape[1]), np.float32)
        mean, square, flat, change = (np.zeros_like(self.flat) if rate else None for _ in range(4))
        gradient = self.shape.parts(flat) if rate else None
        for step, start in enumerate(range(0, len(target), w), 1):
            part = slice(start, start + w)
            kept, wanted = self.forward(given[part], going[part], h), target[part].ravel()
            h, places = kept[1][-1], np.flatnonzero(wanted >= 0)
            places = places[np.argsort(self.shape.group(wanted[places]), kind="stable")]
            states = kept[1].transpose(1, 0, 2).reshape(n, -1)
            if rate:
                flat[:] = 0
            scores[part].reshape(-1)[places], back = self.output(states.take(places, axis=1).T, wanted[places], gradient)
            if rate:
                states[:] = 0
                states[:, places] = back.T
                back = np.ascontiguousarray(states.reshape(n, -1, target.shape[1]).transpose(1, 0, 2))
                self.backward(given[part], going[part], kept, back, gradient)
                flat /= max(1, len(places))
                mean *= 0.9
                mean += np.multiply(flat, 0.1, out=change)
                square *= 0.99
                flat *= change
                flat *= 0.1
                square += flat
                np.sqrt(square, out=change)
                change *= (1 - 0.99**step) ** -0.5
                change += 1e-6
                np.divide(mean, change, out=change)
                change *= rate / (1 - 0.9**step)
                self.flat += change
        return side.read(scores)


@dataclass
class LanguageModel:
    """Keys, counts and symbols of the most common words by key, the network's weights, and totals of the corpus."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    weights: np.ndarray
    tokens: int  # N, ends included
    distinct: int  # V, the end included
    ends: int
    other_tokens: int  # of words from the symbol ``shape.symbols`` on
    other_distinct: int
    shape: Shape
    totals: np.ndarray  # as in ``Network``

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, count (0 if it isn't among the common words) and symbol of each word."""
        keys = word_keys(words)
        if not len(self.keys):
            return keys, np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return keys, np.where(known, self.counts[at], 0), np.where(known, self.symbols[at], OTHER)


def _numbered_texts(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lengths with the end, symbols, and by distinct word: numbers of the words, keys, counts."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    lengths = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(words).dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    keys, counts, symbol = model.look_up(utf8(coded.dictionary))
    return lengths + 1, np.insert(symbol[ids], np.cumsum(lengths), END), ids, keys, counts


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again; compressed, symbols take half the room of a checkpoint."""
    path = new_run_dir(rows.sparkSession, "symbols")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _encoded(docs: DataFrame, model: LanguageModel, rest: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per text: ``keep``, the ``symbols`` of its words and end, and sums over its words.

    ``n_common`` words are kept with the model and ``n_found`` are in ``rest``; ``common`` and
    ``found`` are their sums of log10(count + 0.5). ``rare`` holds the places (upper half) and
    symbols (lower half) of the latter, which are ``OTHER`` in ``symbols``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(replace(model, weights=None))
    read = docs.select(F.col(text_col).cast("string").alias("__text"), *keep)
    names = ["symbols", "n_common", "common", "at", "terms"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for part in slices(utf8(texts), 8 << 20):
                lengths, symbols, ids, keys, n = _numbered_texts(texts[part], sent.value)
                words, known = lengths - 1, n[ids] > 0
                place = np.arange(len(ids)) - np.repeat(np.cumsum(words) - words, words)
                lists = lambda values, sizes, kind: pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values.astype(kind)))
                missing = sums(~known, words)
                columns = [lists(symbols, lengths, np.int32), pa.array(sums(known, words).astype(np.int64)), pa.array(sums(np.log10(n + 0.5)[ids] * known, words))]
                columns += [lists(place[~known], missing, np.int32), lists(keys[ids[~known]], missing, np.int64)]
                yield pa.record_batch([*(c.slice(part.start, len(words)) for c in batch.columns[1:]), *columns], names=[*batch.schema.names[1:], *names])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in read.schema.fields[1:])
    coded = read.mapInArrow(encode, f"{kinds}symbols array<int>, n_common long, common double, at array<int>, terms array<long>")
    coded = _written(coded.withColumn("__row", F.monotonically_increasing_id()))
    looked = coded.select("__row", F.inline(F.arrays_zip("at", "terms"))).join(rest.withColumnRenamed("term", "terms"), "terms")
    placed = F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("symbol"))
    looked = looked.groupBy("__row").agg(F.collect_list(placed).alias("rare"), F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 0.5)).alias("found"))
    return coded.drop("at", "terms").join(looked, "__row", "left").drop("__row").fillna(0, ["n_found", "found"])


def _sequences(lists: pa.Array, rare: pa.Array, most: int = 1 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of encoded texts with about ``most`` tokens each: their lengths and all their symbols."""
    count = lambda x: pc.fill_null(pc.list_value_length(x), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths, symbols, places = count(lists), np.array(lists.flatten()), np.array(rare.flatten(), np.int64)
    ends = np.cumsum(lengths)
    symbols[np.repeat(ends - lengths, count(rare)) + (places >> 32)] = places & 0xFFFFFFFF
    edges = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(lengths)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield slice(a, b), lengths[a:b], symbols[ends[a] - lengths[a] : ends[b - 1]]


def _average_weights(coded: DataFrame, model: LanguageModel, lanes: int, rate: float) -> np.ndarray:
    """One pass of training in every partition from the same start; mean of the results by number of words."""
    start = model.weights, model.shape, model.totals
    sent = coded.sparkSession.sparkContext.broadcast(start)
    names = ["weights", "seen"]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, shape, totals = sent.value
        network, seen = Network(shape, weights.copy(), totals), 0
        for batch in batches:
            for _, lengths, symbols in _sequences(*batch.columns):
                network.run(symbols, lengths, lanes, rate)
                seen += len(symbols)
        if seen:
            yield pa.record_batch([pa.array([network.flat.astype(np.float32).tobytes()]), pa.array([seen])], names=names)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, total = 0.0, 0
        for batch in batches:
            for weights, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total += seen
                mean += (np.frombuffer(weights, np.float32) - mean) * (seen / total)
        if total:
            yield pa.record_batch([pa.array([mean.astype(np.float32).tobytes()]), pa.array([total])], names=names)

    # One row from each task, averaged in a fixed number of groups first, so that few reach the driver.
    kind = "weights binary, seen long"
    grouped = coded.mapInArrow(learn, kind).repartition(GROUPS).mapInArrow(average, kind)
    found = next(average(grouped.toArrow().to_batches()), None)
    return np.frombuffer(found["weights"][0].as_py(), np.float32).copy() if found else model.weights


def _numbered_words(counts: DataFrame, first: int) -> DataFrame:
    """``counts`` with a ``symbol`` for each word, from ``first`` on, the most frequent first."""
    placed = checkpointed(counts.sort(F.desc("n"), "term").withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    sizes = sorted((r.part, r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([first, *(n for _, n in sizes)]).tolist()
    before = F.create_map(*[F.lit(x) for (p, _), at in zip(sizes, starts) for x in (p, at)]) if sizes else F.create_map(F.lit(0), F.lit(first))
    return placed.select("term", "n", (before[part] + F.col("__at").bitwiseAND((1 << 33) - 1)).cast("int").alias("symbol"))


def _untrained(docs: DataFrame, text_col: str, shape: Shape, common: int) -> tuple[LanguageModel, DataFrame]:
    """The words of ``docs`` with the network's first weights, as ``train`` returns them."""
    counts = checkpointed(term_counts(docs, text_col))
    sizes = sorted(((r.n, r["count"]) for r in counts.groupBy("n").count().toLocalIterator()), reverse=True)
    total, kept, least = docs.count(), 0, 0
    for n, terms in sizes:
        if kept + terms > common:
            break
        kept, least = kept + terms, n
    top = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "term"], ascending=[False, True]) if kept else counts.limit(0).toPandas()
    keys, frequency = top["term"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    symbols = np.arange(len(keys)) + 2
    words, distinct = sum(n * t for n, t in sizes), sum(t for _, t in sizes)
    inside = symbols < shape.symbols
    # Words that the table holds are never among those with their own vectors.
    first = max(len(keys) + 2, shape.symbols)
    rare = max(0, first + distinct - len(keys) - shape.symbols)
    shape = replace(shape, base=int(np.ceil(rare ** (1 / shape.places) - 1e-9)))
    rest = _numbered_words(counts.where(F.col("n") < least) if kept else counts, first)
    totals = np.zeros(shape.base ** (shape.places - 1))
    if rare:
        np.add.at(totals, (symbols[~inside] - shape.symbols) // shape.base, frequency[~inside])
        found = rest.groupBy(F.floor((F.col("symbol") - shape.symbols) / shape.base).alias("at")).agg(F.sum("n").alias("n")).toPandas()
        totals[found["at"].to_numpy(np.int64)] += found["n"].to_numpy(np.int64)
    order = np.argsort(keys)
    start = np.random.default_rng(7).normal(0, 0.1, shape.size).astype(np.float32)
    other = words - int(frequency[inside].sum()), distinct - int(inside.sum())
    model = LanguageModel(keys[order], frequency[order], symbols[order], start, words + total, distinct + (total > 0), total, *other, shape, totals)
    return model, rest


def _learn(coded: DataFrame, model: LanguageModel, lanes: int, rate: float, rounds: int) -> None:
    """Trains the model's network on all encoded texts, ``rounds`` times."""
    # Copies that see few words each have a worse average, so small files are joined while every core has work.
    copies = max(coded.sparkSession.sparkContext.defaultParallelism, model.tokens // COPY_TOKENS)
    coded = coded.select("symbols", "rare").coalesce(copies)
    for _ in range(rounds):
        model.weights = _average_weights(coded, model, lanes, rate)


def train(
    docs: DataFrame, text_col: str = "text", shape: Shape | None = None, common: int = 200_000, lanes: int = 128, rate: float = 0.01, rounds: int = 2
) -> tuple[LanguageModel, DataFrame]:
    """A model of all texts in ``docs``, and a written table of the words outside it (``term``, ``n``, ``symbol``).

    At most ``common`` words and their counts are kept with the model, those above a
    count that the histogram of counts gives; the rest stay in the table. An empty
    table gives a model that has seen no word.
    """
    model, rest = _untrained(docs, text_col, shape or Shape(), common)
    _learn(_written(_encoded(docs, model, rest, text_col).select("symbols", "rare")), model, lanes, rate, rounds)
    return model, rest


def score_texts(docs: DataFrame, model: LanguageModel, rest: DataFrame, doc_id: str = "doc_id", text_col: str = "text", lanes: int = 512) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words (A-Z lower-cased) and an end. ``n_known`` of them occur in the
    training texts. ``base_score`` adds log10((c + 0.5) / (N + 0.5 (V + 1))) with a token's count c.
    ``score`` is the log10 probability of the whole text by the network. A word that the
    training texts don't have counts as half an occurrence among the rare ones.

    Words that aren't kept with the model are looked up by a join. A null or empty text
    is its end alone; repeated documents each get a row; an empty table gives an empty result.
    """
    coded = _encoded(docs.select(F.col(doc_id).alias("__id"), F.col(text_col).alias("__own")), model, rest, "__own", ("__id",))
    return _scores(coded, model, doc_id, lanes)


def train_and_score(
    docs: DataFrame, learns: Column, doc_id: str = "doc_id", text_col: str = "text", shape: Shape | None = None, common: int = 200_000, lanes: int = 128, rate: float = 0.01, rounds: int = 2
) -> tuple[LanguageModel, DataFrame]:
    """A model of the texts for which ``learns`` is true, and the scores of all texts as ``score_texts`` gives them.

    Every text is encoded once, for training and for its score.
    """
    docs = docs.select(F.col(doc_id).alias("__id"), F.col(text_col).alias("__own"), F.coalesce(learns, F.lit(False)).alias("__learns"))
    model, rest = _untrained(docs.where("__learns"), "__own", shape or Shape(), common)
    coded = _written(_encoded(docs, model, rest, "__own", ("__id", "__learns")))
    _learn(coded.where("__learns"), model, lanes, rate, rounds)
    return model, _scores(coded, model, doc_id)


def _scores(coded: DataFrame, model: LanguageModel, doc_id: str, lanes: int = 512) -> DataFrame:
    """The rows of ``score_texts`` from encoded texts."""
    sent = coded.sparkSession.sparkContext.broadcast((model.shape, model.weights, model.totals))
    coded = coded.select("symbols", "rare", "__id", "n_common", "common", "n_found", "found")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(*sent.value)
        for batch in batches:
            for part, lengths, symbols in _sequences(*batch.columns[:2]):
                rare = sums(symbols >= network.shape.symbols, lengths).astype(np.int64)
                columns = [lengths, rare, sums(network.run(symbols, lengths, lanes), lengths) / np.log(10)]
                yield pa.record_batch([*(c.slice(part.start, len(lengths)) for c in batch.columns[2:]), *map(pa.array, columns)], names=[*batch.schema.names[2:], "n_tokens", "n_rare", "network"])

    kind = coded.schema["__id"].dataType.simpleString()
    found = coded.mapInArrow(score, f"__id {kind}, n_common long, common double, n_found long, found double, n_tokens long, n_rare long, network double")
    known = F.col("n_common") + F.col("n_found")
    unseen = 0.5 / (model.other_tokens + 0.5 * (model.other_distinct + 1))
    missing = F.col("n_tokens") - 1 - known
    base = F.col("common") + F.col("found") + missing * float(np.log10(0.5)) + float(np.log10(model.ends + 0.5))
    base -= F.col("n_tokens") * float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    own = F.col("network") + missing * float(np.log10(unseen)) + F.col("n_rare") * float(np.log10(1 - min(unseen, 0.5)))
    return found.select(F.col("__id").alias(doc_id), "n_tokens", (known + int(model.ends > 0)).alias("n_known"), base.alias("base_score"), own.alias("score"))
