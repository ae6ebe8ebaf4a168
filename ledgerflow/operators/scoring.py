"""Scoring of the review queue by a caller-supplied model.

A scorer turns scorer-input rows into one ``(entry_id, adjusted_account)`` row
per distinct non-null entry id, so integration never multiplies a line. Two
adapters are provided: ``PandasBatchScorer`` runs any pandas-in/pandas-out model
on executors over Arrow batches (``mapInPandas``); ``AccountHistoryScorer`` is a
Spark-native model fitted on the lines the rule tiers already classified.
A scoring failure fails the job; no partial result is returned.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.config import CloseConfig
from ledgerflow.functions.text import memo_key, supplier_memo
from ledgerflow.operators.reports import review_queue, scorer_input

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("entry_id", T.StringType(), True), T.StructField("adjusted_account", T.StringType(), True)]
)


class Scorer(Protocol):
    def score(self, scorer_input: DataFrame) -> DataFrame:
        """(entry_id, adjusted_account), one row per distinct non-null unique_key."""


def one_row_per_key(scorer_input: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The representative row of each non-null unique_key: the largest absolute
    amount, then the smallest account code and text feature. A grouped max-by, so
    a key with many rows is reduced map-side before the shuffle. Only ``columns``
    are carried through it, by default all."""
    cols = [c for c in columns or scorer_input.columns if c != "unique_key"]
    order = F.struct(
        F.abs(F.col("amount")).alias("a"),
        (-F.xxhash64("account_code", "supplier_memo")).alias("h"),
    )
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    out = scorer_input.where(F.col("unique_key").isNotNull()).groupBy("unique_key").agg(picked)
    return out.select("unique_key", *[F.col(f"_row.{c}").alias(c) for c in cols])


class PandasBatchScorer:
    """Runs ``model(batch: pandas.DataFrame) -> pandas.Series`` of adjusted accounts
    over Arrow batches of representative rows on the executors."""

    def __init__(self, model: Callable[[pd.DataFrame], pd.Series]):
        self.model = model

    def score(self, scorer_input: DataFrame) -> DataFrame:
        model = self.model

        def run(batches):
            for pdf in batches:
                accounts = model(pdf)
                if len(accounts) != len(pdf):
                    raise ValueError("model returned a different number of rows than it was given")
                yield pd.DataFrame(
                    {"entry_id": pdf["unique_key"].astype("string"), "adjusted_account": accounts.astype("string")}
                )

        return one_row_per_key(scorer_input).mapInPandas(run, PREDICTION_SCHEMA)


class AccountHistoryScorer:
    """Predicts, for a review line's account, the destination account the rule
    tiers most often gave to lines of the same account in the training rows,
    restricted to accounts of the chart (ties: the smaller account). Accounts
    never seen get null. Fitting and scoring are Spark aggregations and joins."""

    def __init__(self, history: DataFrame, chart: DataFrame):
        counts = history.where(F.col("destination_account").isNotNull()).groupBy(
            "account", "destination_account"
        ).agg(F.count(F.lit(1)).alias("_n"))
        chart_accounts = chart.select(F.col("account").alias("_ca")).distinct()
        counts = counts.join(chart_accounts, F.col("destination_account") == F.col("_ca"), "left_semi")
        w = Window.partitionBy("account").orderBy(F.desc("_n"), F.asc("destination_account"))
        self.model = (
            counts.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select(F.col("account").alias("_m_account"), F.col("destination_account").alias("adjusted_account"))
        )

    def score(self, scorer_input: DataFrame) -> DataFrame:
        reps = one_row_per_key(scorer_input, ("account_code",))
        out = reps.join(self.model, F.col("account_code") == F.col("_m_account"), "left")
        return out.select(F.col("unique_key").alias("entry_id"), "adjusted_account")


class DecisionListScorer:
    """Answers by the surest of a line's features: its class, account, shareholder group, and memo phrase.

    For each value of a feature the training rows give the commonest destination and its
    share of them; the value with the greatest share decides. A line that keeps its own
    account counts as such, so accounts never seen can be answered too. Lines without any
    known feature get null.
    """

    def __init__(self, history: DataFrame):
        rows = history.where(F.col("destination_account").isNotNull())
        answer = F.when(F.col("destination_account") == F.col("account"), "").otherwise(F.col("destination_account"))
        rows = rows.select(answer.alias("_answer"), F.explode(self._features("account", supplier_memo("supplier", "memo"))).alias("_feature"))
        counts = rows.groupBy("_feature", "_answer").agg(F.count("*").alias("_n"))
        best = F.max(F.struct("_n", "_answer"))
        # One more row is assumed to differ, so that a value seen once is no certainty.
        self.model = counts.groupBy("_feature").agg(best.alias("_best"), (best["_n"] / (F.sum("_n") + 1)).alias("_share"))

    @staticmethod
    def _features(account: str, text: Column) -> Column:
        phrase = memo_key(text, "-")
        parts = {"class": ["class_code"], "account": ["class_code", account], "group": ["shareholder_group"], "phrase": ["shareholder_group", phrase]}
        return F.array(*[F.to_json(F.array(F.lit(name), *columns)) for name, columns in parts.items()])

    def score(self, scorer_input: DataFrame) -> DataFrame:
        rows = one_row_per_key(scorer_input)
        known = rows.select("unique_key", "account_code", F.explode(self._features("account_code", F.col("supplier_memo"))).alias("_feature"))
        known = known.join(self.model, "_feature", "left")
        answer = F.max_by("_best._answer", F.struct("_share", "_best"))
        found = known.groupBy(F.col("unique_key").alias("entry_id"), "account_code").agg(answer.alias("_answer"))
        return found.select("entry_id", F.when(F.col("_answer") == "", F.col("account_code")).otherwise(F.col("_answer")).alias("adjusted_account"))


# What the evaluation needs of a classified row: the layout of the queue, the class and the answer.
SCORED_COLUMNS = [
    "period", "entry_id", "class_name", "route_rank", "destination_account", "shareholder_group", "account_group", "account",
    "amount", "cost_center", "class_code", "treatment", "supplier", "memo",
]


def held_out(folds: int = 5) -> Column:
    """Whether a row's entry is kept from the scorer's training: one in ``folds``, the same in every run."""
    return F.pmod(F.xxhash64("period", "entry_id"), F.lit(folds)) == 0


def known_rows(classified: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Rows whose destination the rules gave, in the classes that also have rows in review.

    They stand in for review rows whose right answer is known. Class names are compared
    exactly, null included.
    """
    reviewed = classified.where(F.col("route_rank") == cfg.review.rank).select(F.col("class_name").alias("_class")).distinct()
    known = classified.where((F.col("route_rank") != cfg.review.rank) & F.col("entry_id").isNotNull() & F.col("destination_account").isNotNull())
    return known.join(reviewed, F.col("class_name").eqNullSafe(F.col("_class")), "left_semi")


def held_out_accuracy(classified: DataFrame, fit: Callable[[DataFrame], Scorer], cfg: CloseConfig) -> DataFrame:
    """How often a scorer names the account that the rules gave, per class.

    ``fit`` makes the scorer from known rows. It never gets a row of a held-out entry; the
    scorer then sees those rows as it would see the review queue, and answers once for each
    entry id, as in a close. A null answer is wrong.
    """
    known = known_rows(classified, cfg)
    asked = known.where(held_out())
    answers = fit(known.where(~held_out())).score(scorer_input(review_queue(asked)))
    answers = answers.select(F.col("entry_id").alias("_entry"), "adjusted_account")
    judged = asked.join(answers, F.col("entry_id").cast("string") == F.col("_entry"), "left")
    right = F.coalesce(F.col("adjusted_account") == F.col("destination_account"), F.lit(False))
    found = judged.groupBy("class_name").agg(F.count("*").alias("held_out"), F.count_if(right).alias("correct"))
    return found.withColumn("accuracy", F.col("correct") / F.col("held_out"))
