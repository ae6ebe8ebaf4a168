"""Find personal data, and the words that give it away.

Addresses and numbers are found by pattern. Words that keep company with one of
them are judged by information: if a word's occurrences lie mostly beside one
protected value, reading the word reveals that value, and it is removed or
generalised too, wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import ALPHANUMERIC, numbered, slices, split_words, term_counts, utf8, word_keys
from ledgerflow.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "generalise": "[TERM]", "remove": ""}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only start where its first run of digits does; so long runs are read once.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def find_values(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in ``text``, by start, then kind."""
    found, end = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, end, "email"))
    if DIGITS.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p) <= 3 and int(p or "0") <= 255 for p in (g.lstrip("0") for g in m.groups())):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(d):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGITS.findall(m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _places(folded: str) -> np.ndarray:
    """Start and end of each word of a text whose separators are blanks."""
    inside = np.frombuffer(folded.encode("latin-1", "replace"), np.uint8) != ord(" ")
    return np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)


def _in_values(places: np.ndarray, spans: list[tuple[int, int, str]]) -> np.ndarray:
    """Whether each word overlaps one of the values."""
    inside = np.zeros(len(places), bool)
    for start, end, _ in spans:
        inside[np.searchsorted(places[:, 1], start, "right") : np.searchsorted(places[:, 0], end)] = True
    return inside


def entities(kind: str, value: str) -> list[str]:
    """The value, and what it shares with others: a person's name or domain, a network, an exchange, a card issuer."""
    value = value.lower()
    if kind == "email":
        name, domain = value.rsplit("@", 1)
        return [value, f"{name}@", f"@{domain}"]
    if kind == "ip":
        return [value, value.rsplit(".", 1)[0] + "."]
    digits = "".join(DIGITS.findall(value))
    return [digits, f"{kind} {digits[:6] if kind == 'card' else digits[:-4]}"]


def _neighbours(text: str, spans: list[tuple[int, int, str]], reach: int) -> Iterator[tuple[str, str, str]]:
    """Every entity, surroundings and word of which a place lies within ``reach`` words of the entity's values.

    Words inside values are left out. A place counts once for an entity, however many of
    its values stand around it.
    """
    folded = text.encode().translate(ALPHANUMERIC).decode() if spans else ""
    places, seen = _places(folded), set()
    inside = _in_values(places, spans)
    for start, end, kind in spans:
        before, after = np.searchsorted(places[:, 1], start, "right"), np.searchsorted(places[:, 0], end)
        near = np.r_[max(0, before - reach) : before, after : min(len(places), after + reach)]
        words = [folded[a:b] for a, b in places[near].tolist()]
        context = " ".join(words)
        for entity in entities(kind, text[start:end]):
            for place, word, own in zip(near.tolist(), words, inside[near].tolist(), strict=True):
                if not own and (entity, place) not in seen:
                    seen.add((entity, place))
                    yield entity, context, word


SLOTS, SHIFTS = 1 << 20, (20, 26, 32, 38)


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``term``. Its size is fixed, so more terms only let more others pass."""
    bits = " | ".join(f"shiftleft(1L, cast(shiftright(term, {s}) & 63 as int))" for s in SHIFTS)
    rows = terms.groupBy(F.expr(f"term & {SLOTS - 1}L").alias("slot")).agg(F.bit_or(F.expr(bits)).alias("bits")).toPandas()
    out = np.zeros(SLOTS, np.int64)
    out[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out


def _may_hold(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes the filter; all of its terms do."""
    bits = np.zeros(len(keys), np.int64)
    for s in SHIFTS:
        bits |= np.int64(1) << ((keys >> s) & 63)
    return held[keys & (SLOTS - 1)] & bits == bits


SPAN = "start: long, end: long, kind: string"
LIKELY = "term: long, start: long, end: long"


def find_personal_data(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
    reach: int = 8,
    min_contexts: int = 3,
    generalise: float = 0.8,
    remove: float = 0.95,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep``, ``base`` and ``revealing`` spans.

    ``base`` holds the values found by pattern (start, end, kind; characters, end
    exclusive). ``revealing`` holds words of kind 'generalise' or 'remove' outside them.
    What they protect are ``entities``: single values, and people, domains, networks and
    the like that several values share. For a word t and an entity v, p(v) is the share of
    all words that stand within ``reach`` words of v, and p(v|t) the same share of t's
    occurrences. The word discloses log(p(v|t) / p(v)) of the entity's information, -log p(v). From
    the share ``generalise`` it is generalised, from ``remove`` removed. Counts cover all
    documents; a pair needs ``min_contexts`` different surroundings, so copies of one
    text are no evidence. A revealing word is reported at each of its places in all
    texts, since it points to the value there too.

    A null text is empty; repeated documents each get a row; a table without
    personal data gives empty spans.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("__text"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = [row for text in batch.column(0).to_pylist() if text for row in _neighbours(text, find_values(text), reach)]
            keys = word_keys([x.encode() for row in around for x in row]).reshape(-1, 3)
            yield pa.record_batch([*map(pa.array, keys.T.copy())], names=["value", "context", "term"])

    beside = texts.mapInArrow(look_around, "value long, context long, term long")
    pairs = beside.groupBy("value", "term", "context").agg(F.count("*").alias("n")).groupBy("value", "term").agg(F.sum("n").alias("near"), F.count("*").alias("contexts"))
    pairs = checkpointed(pairs)
    values = pairs.groupBy("value").agg(F.sum("near").alias("value_words"))
    likely = pairs.where(F.col("contexts") >= min_contexts)
    terms = checkpointed(term_counts(docs, text_col, ALPHANUMERIC))
    all_words = terms.agg(F.sum("n").cast("double")).scalar()
    shares = likely.join(values, "value").join(terms, "term")
    given = F.least(F.col("near") / F.col("n"), F.lit(1.0))
    # An entity that stands beside all words is no secret.
    disclosed = F.when(F.col("value_words") < all_words, 1 - F.log(given) / F.log(F.col("value_words") / all_words))
    kind = F.when(F.max("disclosed") >= remove, "remove").otherwise("generalise")
    revealing = shares.select("term", disclosed.alias("disclosed")).where(F.col("disclosed") >= generalise).groupBy("term").agg(kind.alias("kind"))
    revealing = checkpointed(revealing)

    sent = docs.sparkSession.sparkContext.broadcast(_term_filter(revealing))
    read = docs.select(F.col(text_col).cast("string").alias("__text"), F.col(doc_id), *[F.col(c) for c in keep])
    span, likely_term = (pa.list_(pa.struct([(n, pa.string() if n == "kind" else pa.int64()) for n in names])) for names in (("start", "end", "kind"), ("term", "start", "end")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, likely, texts = [], [], utf8(batch.column(0))
            for part in slices(texts, 8 << 20):
                lists = [split_words(text, ALPHANUMERIC) for text in texts[part]]
                ids, words = numbered(lists)
                keys = word_keys(words)
                hits = np.flatnonzero(_may_hold(sent.value, keys)[ids])
                edges = np.cumsum([0, *map(len, lists)])
                cuts = np.searchsorted(hits, edges).tolist()
                for i, text in enumerate(texts[part]):
                    spans, own = find_values((text or b"").decode()), hits[cuts[i] : cuts[i + 1]]
                    base.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
                    likely.append([])
                    if len(own):
                        places = _places(text.translate(ALPHANUMERIC).decode())
                        free = own[~_in_values(places, spans)[own - edges[i]]]
                        at = places[free - edges[i]].tolist()
                        likely[-1] = [{"term": t, "start": a, "end": b} for t, (a, b) in zip(keys[ids[free]].tolist(), at, strict=True)]
            yield pa.record_batch([*batch.columns[1:], pa.array(base, span), pa.array(likely, likely_term)], names=[*batch.schema.names[1:], "base", "__likely"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    found = read.mapInArrow(find, f"{columns}, base array<struct<{SPAN}>>, __likely array<struct<{LIKELY}>>")
    found = checkpointed(found.withColumn("__row", F.monotonically_increasing_id()))
    marked = found.select("__row", F.inline("__likely")).join(revealing, "term")
    marked = marked.groupBy("__row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("revealing"))
    none = F.array().cast(f"array<struct<{SPAN}>>")
    return found.join(marked, "__row", "left").select(doc_id, *keep, "base", F.coalesce("revealing", none).alias("revealing"))


def sanitised(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", **settings: float) -> DataFrame:
    """``docs`` with a label in the place of each span that ``find_personal_data`` reports.

    Overlapping spans share the first one's label. All rows and columns stay; a null
    text stays null.
    """
    key = [F.col(doc_id).alias("__id"), F.xxhash64(text_col).alias("__hash")]
    touched = docs.select("*", *key)
    found = find_personal_data(docs.select(*key, F.col(text_col).alias("__text")), "__id", "__text", ("__hash",), **settings)
    spans = found.select("__id", "__hash", F.array_sort(F.concat("base", "revealing")).alias("__spans")).where(F.size("__spans") > 0).dropDuplicates(["__id", "__hash"])
    same = touched["__id"].eqNullSafe(spans["__id"]) & (touched["__hash"] == spans["__hash"])
    joined = touched.join(spans, same, "left").drop("__id", "__hash")

    text, labels = F.col(text_col), F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])

    def mask(done: Column, s: Column) -> Column:
        upto = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"].cast("int") - done["at"]), labels[s["kind"]])
        end = F.greatest(done["at"], s["end"].cast("int"))
        return F.struct(F.when(s["start"] >= done["at"], upto).otherwise(done["out"]).alias("out"), end.alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("__spans", start, mask, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(clean)).drop("__spans")
