"""Quality rules as weak supervision.

Rules vote that a document is good or bad, or abstain. Expectation-maximisation
over the vote patterns of all documents estimates how often each rule is right;
a document's posterior probability of being good then replaces the demand that
it pass every rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
WINDOW = 5


def counted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds what the rules look at, from whole texts (null counts as empty).

    ``n_words`` between ASCII white space; ``word_chars`` in them; ``n_symbols`` (``#*$%&|<>``);
    ``n_capitals`` (A-Z); ``n_marks`` (exclamation marks); ``n_dup_lines`` (lines with a
    word that equal an earlier one); ``n_repeat_words`` (words inside a window of five words
    that occurs more than once in the text).
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    number = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = docs.select(
        "*",
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        number("[#*$%&|<>]").alias("n_symbols"),
        number("[A-Z]").alias("n_capitals"),
        number("!").alias("n_marks"),
        lines.alias("__lines"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("__words"),
    )
    n, word = F.size("__words"), lambda i: F.get("__words", i)
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[word(i + k) for k in range(WINDOW)]))
    second = words.select(
        *[c for c in words.columns if not c.startswith("__")],
        n.cast("long").alias("n_words"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, windows).otherwise(F.array().cast("array<long>")).alias("__windows"),
    )
    # Only texts with a repeated window need to know where it stands: sort windows, keep equal neighbours.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.array_sort(F.transform("__windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    third = second.select("*", F.when(repeats, placed).alias("__sorted")).drop("__windows")
    near = lambda i: F.get("__sorted", i)["w"]
    equal = F.filter("__sorted", lambda x, i: x["w"].eqNullSafe(near(i - 1)) | x["w"].eqNullSafe(near(i + 1)))
    fourth = third.select("*", F.array_sort(F.transform(equal, lambda x: x["i"])).alias("__at")).drop("__sorted")
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        "__at",
        start,
        lambda done, i: F.struct((done["covered"] + F.least(F.lit(WINDOW), i - done["last"])).alias("covered"), i.alias("last")),
        lambda done: done["covered"],
    )
    return fourth.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).drop("__at")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def votes() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes bad and when good; otherwise it abstains."""
    length = _share("word_chars", "n_words")
    return {
        "symbols": (_share("n_symbols", "n_words") > 0.1, _share("n_symbols", "n_words") == 0),
        "symbol density": (_share("n_symbols", "word_chars") > 0.03, _share("n_symbols", "word_chars") < 0.001),
        "capitals": (_share("n_capitals", "word_chars") > 0.2, _share("n_capitals", "word_chars") < 0.1),
        "exclamations": (_share("n_marks", "n_words") > 0.2, _share("n_marks", "n_words") < 0.05),
        "repeated words": (_share("n_repeat_words", "n_words") > 0.2, F.col("n_repeat_words") == 0),
        "repeated lines": (F.col("n_dup_lines") > 2, F.col("n_dup_lines") == 0),
        "word length": (~length.between(3.5, 7), length.between(4.3, 6.2)),
    }


ABSTAIN, BAD, GOOD = range(3)


def _posterior(model: Column, pattern: Column) -> Column:
    """Probability of 'good' given the votes and each class's habits (``good`` and ``bad``: log-probabilities of votes, by rule)."""
    log_odds = F.aggregate(pattern, model["log_odds"], lambda total, at: total + F.get(model["good"], at) - F.get(model["bad"], at))
    return 1 / (1 + F.exp(-log_odds))


def rule_model(patterns: Column, n_rules: int, rounds: int, prior: float) -> Column:
    """Expectation-maximisation over vote patterns, as one expression.

    ``patterns`` holds structs of ``votes`` (for rule r with vote v the number 3r+v) and
    ``n`` (documents). The two classes start from ``prior`` and from rules that seldom call a
    good document bad, but often miss a bad one. Each round weighs the patterns by their posterior and counts
    how often each class gives each vote. Returns log_odds, good and bad.
    """
    log = lambda *shares: F.array(*[F.log(F.lit(x)) for x in shares * n_rules])
    start = F.struct(
        F.log(F.lit(prior / (1 - prior))).alias("log_odds"),
        log(0.2, 0.003, 0.797).alias("good"),
        log(0.2, 0.3, 0.5).alias("bad"),
    )
    total = lambda weighed, name: F.aggregate(weighed, F.lit(0.0), lambda a, x: a + x[name])

    def habits(weighed: Column, name: str) -> Column:
        cast = lambda at: F.aggregate(F.filter(weighed, lambda x: F.array_contains(x["votes"], at)), F.lit(1.0), lambda a, x: a + x[name])
        return F.transform(F.sequence(F.lit(0), F.lit(3 * n_rules - 1)), lambda at: F.log(cast(at) / (total(weighed, name) + 3)))

    def round_(model: Column, _: Column) -> Column:
        posterior = lambda x: _posterior(model, x["votes"])
        weigh = lambda x: F.struct(x["votes"].alias("votes"), (x["n"] * posterior(x)).alias("good"), (x["n"] * (1 - posterior(x))).alias("bad"))
        update = lambda w: F.struct(F.log((total(w, "good") + 1) / (total(w, "bad") + 1)).alias("log_odds"), habits(w, "good").alias("good"), habits(w, "bad").alias("bad"))
        return F.get(F.transform(F.array(F.transform(patterns, weigh)), update), F.lit(0))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, round_)


def judged(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text_col: str = "text",
    rounds: int = 40,
    prior: float = 0.8,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: its id, the counts of ``counted``, ``p_good`` and ``good``.

    ``p_good`` is the posterior probability that the document is good; ``good`` is
    p_good >= ``threshold``. Null and empty texts have counts of 0 and are judged by them.
    Repeated documents each get a row; an empty table gives an empty result.

    Texts are read once: their counts are written before the model is fitted to all of
    them. There are at most three votes to the power of the number of rules (2187) patterns.
    """
    rules = votes()
    vote = [F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN) + 3 * r for r, (bad, good) in enumerate(rules.values())]
    counts = counted(docs.select(F.col(doc_id), F.col(text_col).alias("__text")), "__text").drop("__text")
    counts = checkpointed(counts.withColumn("votes", F.array(*vote)))
    patterns = counts.groupBy("votes").agg(F.count("*").alias("n")).agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
    fitted = patterns.select("patterns", rule_model(F.col("patterns"), len(rules), rounds, prior).alias("model"))
    posterior = fitted.select(F.explode("patterns").alias("x"), "model").select(F.col("x.votes").alias("votes"), _posterior(F.col("model"), F.col("x.votes")).alias("p_good"))
    return counts.join(F.broadcast(posterior), "votes").select(*[c for c in counts.columns if c != "votes"], "p_good", (F.col("p_good") >= threshold).alias("good"))
