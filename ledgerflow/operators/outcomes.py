"""What became of the ledger: each line's way through the cascade, and the statement of
the reclassified amounts by package and account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.config import CloseConfig
from ledgerflow.operators.cascade import Classification
from ledgerflow.operators.reports import chart_first_package, money_sum


def ledger_line_outcomes(c: Classification) -> DataFrame:
    """One row per ledger line: what dropped it, the line that stands for it, or where it went.

    ``c`` is a classification with ``columns``, so that equal collection lines share their
    ``line_digest``. Every step gives its lines a row, and one grouping by line joins them:
    a line can be lost for one cost group and still be classified through another.
    """
    line = ["row_no", "period"]
    first = c.overridden.groupBy("line_digest").agg(F.min("row_no").alias("merged_into"))
    merged = c.overridden.select(*line, "line_digest").join(first, "line_digest").where("row_no > merged_into")
    steps = {"excluded_class": c.excluded, "account_not_in_chart": c.not_in_chart, "no_group_override": c.lost_collections}
    found = [df.select(*line, F.lit(step).alias("dropped")) for step, df in steps.items()]
    found.append(merged.select(*line, "merged_into"))
    found.append(c.classified.select(*line, F.struct("route_rank", "route").alias("way"), "destination_account", "amount"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).groupBy(*line).agg(
        F.max("dropped").alias("dropped"),
        F.min("merged_into").alias("merged_into"),
        F.array_sort(F.collect_set("way")).route.alias("routes"),
        F.array_sort(F.collect_set("destination_account")).alias("destinations"),
        F.count("way").alias("rows"),
        money_sum().alias("amount_out"),
    )
    outcome = F.when(F.col("rows") > 0, "classified").when(F.col("merged_into").isNotNull(), "merged").otherwise(F.col("dropped"))
    return rows.select(*line, outcome.alias("outcome"), "merged_into", "routes", "destinations", "rows", "amount_out")


def management_statement(classified: DataFrame, chart: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Amounts by month for the whole, each package and each destination account: the month,
    the year to date and the same month a year earlier.

    Only months with classified rows are stated. The ledger is summed by month and account
    first; each sum then adds to the months whose columns cover it.
    """
    month = F.trunc("period", "month")
    sums = classified.groupBy(month.alias("of"), F.col("destination_account").alias("account")).agg(money_sum().alias("amount"))
    packages = chart_first_package(chart).select(F.col("account").alias("_account"), "package")
    named = sums.join(packages, F.col("account") == F.col("_account"), "left")
    package = F.coalesce("package", F.lit(cfg.no_package))
    none = F.lit(None).cast("string")
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), p.alias("package"), a.alias("account"))
        for level, p, a in (("total", none, none), ("package", package, none), ("account", package, F.col("account")))
    ])
    december = F.make_date(F.year("of"), F.lit(12), F.lit(1))
    covering = F.concat(F.sequence("of", december, F.expr("interval 1 month")), F.array(F.add_months("of", 12)))
    covering = F.when(F.col("of").isNull(), F.array(F.col("of"))).otherwise(covering)
    parts = named.select("of", "amount", F.explode(levels).alias("l")).select("of", "amount", "l.*", F.explode(covering).alias("period"))

    own = F.col("of").eqNullSafe(F.col("period"))
    earlier = F.coalesce(F.year("of") < F.year("period"), F.lit(False))
    stated = parts.groupBy("period", "level", "package", "account").agg(
        money_sum(F.when(own, F.col("amount"))).alias("amount"),
        money_sum(F.when(~earlier, F.col("amount"))).alias("year_to_date"),
        money_sum(F.when(earlier, F.col("amount"))).alias("prior_year"),
        F.max(own).alias("own"),
    )
    # A month has as many rows here as accounts, not as ledger lines.
    return stated.withColumn("own", F.max("own").over(Window.partitionBy("period"))).where("own").drop("own")
