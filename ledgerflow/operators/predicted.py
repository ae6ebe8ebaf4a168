"""What supplied predictions decide: the effect of a minimum confidence, and the default
accounts that they suggest for value classes without a rule.

Review lines are summed by entry before they meet the predictions, so neither a repeated
prediction nor an entry with many lines multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.reports import money_sum

THRESHOLDS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _sum(c: str | Column, name: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)


def prediction_threshold_impact(review: DataFrame, predictions: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Per period and threshold: review lines that keep a prediction at least that sure, those
    that fall back to their own account, and the rows and money that come out or move.

    A null, NaN or negative confidence counts as 0.
    """
    confidence = F.greatest(F.nanvl(F.coalesce("confidence", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    kept = [F.count_if(confidence >= t).alias(f"n{i}") for i, t in enumerate(thresholds)]
    counts = F.array(*[f"n{i}" for i in range(len(thresholds))])
    answers = predictions.where("entry_id is not null").groupBy(F.col("entry_id").alias("_entry"), "adjusted_account").agg(*kept)
    by_account = answers.select(F.col("_entry").alias("_own_entry"), "adjusted_account", counts.alias("staying"))
    by_entry = answers.groupBy("_entry").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(thresholds))]).select("_entry", counts.alias("kept"))

    lines = review.groupBy("period", "row_no", "entry_id", "account", "amount").agg(F.count("*").alias("copies"))
    groups = lines.groupBy("period", "entry_id", "account").agg(
        F.count("*").alias("lines"), F.sum("copies").alias("copies"), F.sum(F.col("copies") * F.coalesce("amount", F.lit(0))).alias("money")
    )
    met = groups.join(by_entry, F.col("entry_id") == F.col("_entry"), "left")
    met = met.join(by_account, (F.col("entry_id") == F.col("_own_entry")) & (F.col("account") == F.col("adjusted_account")), "left")
    steps = F.array(*[F.lit(t).cast("decimal(3,2)") for t in thresholds])
    met = met.select("*", F.posexplode(steps).alias("i", "threshold"))
    met = met.withColumns({c: F.coalesce(F.get(c, F.col("i")), F.lit(0)) for c in ("kept", "staying")})

    predicted, rows = F.col("kept") > 0, F.greatest("kept", F.lit(1))
    return met.groupBy("period", "threshold").agg(
        _sum(F.when(predicted, F.col("lines")), "predicted_lines"),
        _sum(F.when(~predicted, F.col("lines")), "own_account_lines"),
        _sum(F.col("copies") * rows, "rows"),
        money_sum(F.col("money") * rows).alias("amount"),
        money_sum(F.col("money") * (F.col("kept") - F.col("staying"))).alias("amount_moved"),
    )


def suggested_class_defaults(review: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per value class with review lines: the account that most of them were predicted to.

    A line counts once, and votes once for each account predicted for its entry; on a tie
    the account first in order wins. Without votes the suggestion and its share are null.
    """
    # As many accounts for an entry as the chart has, at most.
    votes = predictions.where("entry_id is not null and adjusted_account is not null").groupBy(F.col("entry_id").alias("_entry"))
    votes = votes.agg(F.collect_set("adjusted_account").alias("accounts"))
    lines = review.select("row_no", "class_name", "entry_id", "amount").distinct()
    groups = lines.groupBy("class_name", "entry_id").agg(F.count("*").alias("lines"), money_sum().alias("money"))
    met = groups.join(votes, F.col("entry_id") == F.col("_entry"), "left")
    met = met.select("class_name", "lines", "money", F.posexplode_outer("accounts").alias("place", "account"))
    once = F.coalesce("place", F.lit(0)) == 0
    accounts = met.groupBy("class_name", "account").agg(
        _sum("lines", "votes"), money_sum("money").alias("amount"), _sum(F.when(once, F.col("lines")), "lines")
    )
    voted = F.col("account").isNotNull()
    order = F.struct((-F.col("votes")).alias("least"), "account", "votes", "amount")
    best = accounts.groupBy("class_name").agg(
        _sum("lines", "review_lines"), _sum(F.when(voted, F.col("lines")), "voting_lines"), F.min(F.when(voted, order)).alias("best")
    )
    return best.select(
        "class_name", "review_lines", "voting_lines", F.col("best.account").alias("suggested_account"),
        F.coalesce("best.votes", F.lit(0).cast("long")).alias("votes"),
        F.expr("try_divide(best.votes, voting_lines)").cast(T.DoubleType()).alias("share"),
        F.coalesce("best.amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )
