"""Toxic spans by a linear-chain conditional random field.

The field tags each word as toxic or not. Its forward-backward marginals give the
offending spans and, added up, a document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.sequences import Lanes, sums
from ledgerflow.llm.simhash import shingles
from ledgerflow.llm.words import ALPHANUMERIC, numbered, slices, split_words, utf8, word_keys

WORD = re.compile("[^ ]+")  # after mapping by ALPHANUMERIC
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def features(word: bytes) -> list[str]:
    """A word and its beginnings, which inflected forms share."""
    w = word.decode().lower()
    return ["=" + w, *(w[:n] for n in range(3, min(len(w), 9)))]


def marginals(emission: np.ndarray, lanes: Lanes, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each token is toxic, and expected moves between states (from, to).

    ``emission`` is a token's log-odds of toxic by itself; ``move`` holds the log-weights of
    moves. With two states, forward and backward weights reduce to one ratio each.
    """
    odds, m = lanes.lay(np.exp(np.clip(emission, -30, 30)), 1.0), np.exp(move)
    forward, backward = np.empty(lanes.shape), np.ones(lanes.shape)
    ratio = np.ones(lanes.shape[1])
    for t in range(lanes.shape[0]):
        into = np.where(lanes.first[t], 1.0, (m[0, 1] + ratio * m[1, 1]) / (m[0, 0] + ratio * m[1, 0]))
        ratio = forward[t] = np.clip(odds[t] * into, 1e-30, 1e30)
    used = lanes.lay(np.ones(len(emission), bool))
    for t in range(lanes.shape[0] - 2, -1, -1):
        later = odds[t + 1] * backward[t + 1]
        back = (m[1, 0] + m[1, 1] * later) / (m[0, 0] + m[0, 1] * later)
        backward[t] = np.where(lanes.first[t + 1] | ~used[t + 1], 1.0, np.clip(back, 1e-30, 1e30))
    both = forward * backward
    linked = used[1:] & used[:-1] & ~lanes.first[1:]
    a, later = forward[:-1][linked], (odds * backward)[1:][linked]
    joint = np.stack([np.full(len(a), m[0, 0]), m[0, 1] * later, a * m[1, 0], a * m[1, 1] * later])
    return lanes.read(both / (1 + both)), (joint / joint.sum(0)).sum(1).reshape(2, 2)


@dataclass
class SpanTagger:
    """Weights of word features and moves, and how marginals make a document's score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -5.0
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    score: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0]))

    def emission(self, word: bytes) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def probability(self, p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Document scores from the marginals of their words."""
        return 1 / (1 + np.exp(-evidence(p, lengths) @ self.score))


def evidence(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: 1, expected toxic words (log), and whether any word is likely toxic."""
    clean = sums(np.log1p(-np.clip(p, 0, 1 - 1e-6)), lengths)
    return np.stack([np.ones(len(lengths)), np.log1p(np.maximum(0, sums(p, lengths))), 1 - np.exp(clean)], axis=1)


def token_labels(texts: list[list[bytes]], toxic: np.ndarray) -> set[str]:
    """Features that mark toxic words, judged by the labelled texts they occur in.

    A feature counts if its texts are toxic so much more often than others that chance
    would hardly bring forth one such feature among all (log-likelihood ratio).
    """
    seen: Counter[str] = Counter()
    bad: Counter[str] = Counter()
    # Near copies are no further evidence: texts that share their smallest three-word key count once.
    once = {int(word_keys(shingles(words, 3)).min()): (words, y) for words, y in zip(texts, toxic, strict=True) if words}
    base = float(np.clip(np.mean([y for _, y in once.values()] or [0]), 1e-6, 1 - 1e-6))
    for words, y in once.values():
        own = set(chain.from_iterable(map(features, set(words))))
        seen.update(own)
        if y:
            bad.update(own)
    found = set()
    for f, k in bad.items():
        n = seen[f]
        gain = k * np.log(k / n / base) + ((n - k) * np.log((n - k) / n / (1 - base)) if k < n else 0)
        if 2 * k > n and gain > np.log(len(seen)):
            found.add(f)
    return found


def sections(lengths: np.ndarray, most: int) -> np.ndarray:
    """Lengths of the sections, of ``most`` words at most, that texts of these lengths are divided into."""
    n = -(-lengths // most)
    out, full = np.full(n.sum(), most), lengths > 0
    out[np.cumsum(n)[full] - 1] = (lengths - (n - 1) * most)[full]
    return out


def train(texts: list[bytes], toxic: list[int], rounds: int = 40, rate: float = 0.4, decay: float = 1e-4, lanes: int = 1024, section: int = 256) -> SpanTagger:
    """Fits a tagger to labelled texts.

    Words of toxic texts that carry a marking feature are labelled toxic, all others
    clean; the field is then fitted to these labels by gradient steps (Adam), and the
    document score to the texts' labels. For fitting, texts are divided into sections of
    ``section`` words; all of them count. Without both labels the score stays low.
    """
    tagger, y = SpanTagger(), np.array(toxic, bool)
    if not y.any() or y.all():
        return tagger
    same: dict[bytes, bytes] = {}  # one object for all occurrences of a word
    words = [[same.setdefault(w, w) for w in split_words(t, ALPHANUMERIC)] for t in texts]
    lengths = np.array(list(map(len, words)))
    marking = token_labels(words, y)
    ids, types = numbered(words)
    del words, same
    own = [features(w) for w in types]
    names = {f: i for i, f in enumerate(f for f, n in Counter(chain.from_iterable(own)).items() if n > 1 or f in marking)}
    pairs = np.array([(i, names[f]) for i, fs in enumerate(own) for f in fs if f in names]).reshape(-1, 2)
    marked = np.array([not marking.isdisjoint(fs) for fs in own])
    truth = marked[ids] & np.repeat(y, lengths)
    # Sections of texts side by side, a block at a time: neither a long text nor a large sample needs much memory or many steps.
    cut = sections(lengths, section)
    ends = np.cumsum(cut)
    linked = np.ones(len(ids) + 1, bool)
    linked[ends - cut] = False
    moves = np.bincount((2 * truth[:-1] + truth[1:])[linked[1:-1]], minlength=4).reshape(2, 2)
    blocks = [(slice(ends[k] - cut[k], ends[min(k + lanes, len(cut)) - 1]), Lanes(cut[k : k + lanes], lanes)) for k in range(0, len(cut), lanes)]

    size = len(names) + 5  # features, bias, moves
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    x[len(names)] = tagger.bias
    for step in range(1, rounds + 1):
        emission = x[len(names)] + np.bincount(pairs[:, 0], x[pairs[:, 1]], len(types))
        by_type, expected = np.zeros(len(types)), np.zeros((2, 2))
        for tokens, side in blocks:
            p, moved = marginals(emission[ids[tokens]], side, x[-4:].reshape(2, 2))
            by_type += np.bincount(ids[tokens], p - truth[tokens], len(types))
            expected += moved
        gradient = np.concatenate((np.bincount(pairs[:, 1], by_type[pairs[:, 0]], len(names)), [by_type.sum()], (expected - moves).ravel())) / max(1, truth.sum())
        gradient += decay * x
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    tagger.weights = {f: float(x[i]) for f, i in names.items() if abs(x[i]) > 1e-3}
    tagger.bias, tagger.move = float(x[len(names)]), x[-4:].reshape(2, 2)

    emission = np.array([tagger.emission(w) for w in types])
    facts = evidence(np.concatenate([marginals(emission[ids[tokens]], side, tagger.move)[0] for tokens, side in blocks]), lengths)
    score = np.zeros(3)
    for _ in range(30):  # logistic regression by Newton's method
        q = 1 / (1 + np.exp(-np.clip(facts @ score, -30, 30)))
        score -= np.linalg.solve((facts * (q * (1 - q))[:, None]).T @ facts + 0.1 * np.eye(3), facts.T @ (q - y) + 0.1 * score)
    tagger.score = score
    return tagger


class Emissions(dict):
    """Each word's emission, worked out when it is first met."""

    def __init__(self, tagger: SpanTagger):
        self.tagger = tagger

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = self.tagger.emission(word)
        return value


def toxic_spans(docs: DataFrame, tagger: SpanTagger, doc_id: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), likely: float = 0.5, lanes: int = 1024) -> DataFrame:
    """One row per document: its id, the ``keep`` columns, ``score`` (0 to 1) and ``spans`` of words that are ``likely`` toxic.

    Whole texts are read. Spans count characters, end exclusive; neighbouring toxic words
    share one. A null or empty text has no spans and the score of a clean text.
    Repeated documents each get a row; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    read = docs.select(F.col(text_col).cast("string").alias("__text"), F.col(doc_id), *[F.col(c) for c in keep])

    def spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
        edge = np.diff(np.r_[0, hit, 0])
        at = [m.span() for m in WORD.finditer(text.translate(ALPHANUMERIC).decode())]
        return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)]

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions = Emissions(model.value)
        for batch in batches:
            texts = utf8(batch.column(0))
            for part in slices(texts, 8 << 20):
                words = [split_words(t, ALPHANUMERIC) for t in texts[part]]
                lengths = np.array(list(map(len, words)))
                emission = np.fromiter(map(emissions.__getitem__, chain.from_iterable(words)), np.float64, int(lengths.sum()))
                p, _ = marginals(emission, Lanes(lengths, lanes), model.value.move)
                score, starts = model.value.probability(p, lengths), np.cumsum(lengths) - lengths
                hits = (p >= likely).astype(np.int8)
                any_ = sums(hits, lengths) > 0
                found = [spans(t, hits[a : a + n]) if h else [] for t, a, n, h in zip(texts[part], starts, lengths, any_, strict=True)]
                yield pa.record_batch([*batch.slice(part.start, len(words)).columns[1:], pa.array(score), pa.array(found, SPANS)], names=[*batch.schema.names[1:], "score", "spans"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    return read.mapInArrow(tag, f"{columns}, score double, spans array<struct<start: long, end: long>>")
