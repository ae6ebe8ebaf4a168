"""Analytic reports over the ledger, the rules and the classification: data
quality, rule usage, reconciliation and trends. Each is a grouped aggregation
(combined partially before its shuffle) or a small window over aggregated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerflow.config import CloseConfig
from ledgerflow.functions.text import fold_text, strip_whitespace
from ledgerflow.operators.cascade import Classification
from ledgerflow.operators.relational import join_null_safe
from ledgerflow.operators.reports import MONEY, money_sum
from ledgerflow.schemas import LEDGER_VALUE_COLUMNS
from ledgerflow.session import checkpointed


def account_movement_matrix(classified: DataFrame) -> DataFrame:
    """Per (period, account, destination, route): rows and money that moved to
    another account (or to no account)."""
    moved = classified.where(
        F.col("destination_account").isNull() | (F.col("destination_account") != F.col("account"))
    )
    return moved.groupBy("period", "account", "destination_account", "route").agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("amount")
    )


def month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def late_entry_report(ledger: DataFrame) -> DataFrame:
    """Per (period, months between entry month and period): lines, money and the
    last load time. Null period or entry date gives a null lag."""
    lag = (month_index("period") - month_index("entry_date")).cast(T.IntegerType())
    return ledger.groupBy("period", lag.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("rows"), money_sum().alias("amount"), F.max("loaded_at").alias("last_loaded_at")
    )


def duplicate_delivery_report(ledger: DataFrame) -> DataFrame:
    """Lines delivered more than once (equal in every column but row_no): the first
    row number, the number of copies and the amount of one copy."""
    g = ledger.groupBy(*LEDGER_VALUE_COLUMNS).agg(
        F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies")
    )
    return g.where(F.col("copies") >= 2).select("first_row_no", "period", "entry_id", "copies", "amount")


def lost_collection_report(c: Classification) -> DataFrame:
    """Cost-map matches dropped for lack of a group override, per (period, group)."""
    return c.lost_collections.groupBy("period", "cost_group").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_no").alias("lines"), money_sum().alias("amount")
    )


def rule_usage(classified: DataFrame, class_accounts: DataFrame, cfg: CloseConfig) -> DataFrame:
    """Per distinct (class, account) rule: its copies, and the lines and money it
    classified on the class-account route (fan-out included)."""
    rules = class_accounts.groupBy("class_name", "account").agg(F.count(F.lit(1)).alias("copies"))
    used = (
        classified.where(F.col("route_rank") == cfg.account_match.rank)
        .groupBy(F.col("class_name").alias("_uc"), F.col("account").alias("_ua"))
        .agg(F.count_distinct("row_no").alias("lines"), F.sum("amount").alias("_amt"))
    )
    j = rules.join(used, F.col("class_name").eqNullSafe(F.col("_uc")) & F.col("account").eqNullSafe(F.col("_ua")),
                   "left")
    return j.select(
        "class_name", "account", "copies", F.coalesce("lines", F.lit(0)).cast(T.LongType()).alias("lines"),
        F.coalesce("_amt", F.lit(0)).cast(MONEY).alias("amount"),
    )


def class_policy_conflicts(class_policy: DataFrame) -> DataFrame:
    """Classes with two or more policy rows, with their sorted distinct treatments
    and default accounts (nulls omitted)."""
    g = class_policy.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("treatment")).alias("treatments"),
        F.sort_array(F.collect_set("default_account")).alias("default_accounts"),
    )
    return g.where(F.col("rows") >= 2)


def chart_duplicate_accounts(chart: DataFrame) -> DataFrame:
    """Accounts listed more than once in the chart, with their sorted packages and
    the package of the first listing."""
    g = chart.where(F.col("account").isNotNull()).groupBy("account").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("package")).alias("packages"),
        F.min_by(F.struct("package"), F.col("row_no")).alias("_first"),
    )
    return g.where(F.col("rows") >= 2).select("account", "rows", "packages",
                                             F.col("_first.package").alias("first_package"))


def cost_map_conflicts(keys: DataFrame) -> DataFrame:
    """Normalised cost-map keys that lead to more than one (finalization, group)."""
    g = keys.groupBy("supplier_key", "memo_key").agg(
        F.count_distinct(F.struct("finalization", "cost_group")).alias("_outcomes"),
        F.count_distinct(F.struct("memo", "supplier")).alias("variants"),
        F.sort_array(F.collect_set("cost_group")).alias("groups"),
        F.count(F.lit(1)).alias("tuples"),
    )
    return g.where(F.col("_outcomes") > 1).drop("_outcomes")


def folded_supplier(cfg: CloseConfig) -> F.Column:
    """Supplier folded for grouping, with the no-supplier sentinel and null as ''."""
    s = F.col("supplier")
    return F.when(s.isNull() | (s == F.lit(cfg.blank_supplier)), F.lit("")).otherwise(fold_text(s))


def top_k_per_group(df: DataFrame, group: str, order: list[F.Column], k: int) -> DataFrame:
    """The first k rows of each group by ``order``, with ``rank`` 1..k. Spark keeps no more
    than k rows of a group in each task before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= k)


def top_collection_suppliers(classified: DataFrame, cfg: CloseConfig, k: int = 10) -> DataFrame:
    """The k suppliers with the largest collection-route amount per period
    (ties by supplier key)."""
    coll = classified.where(F.col("route_rank") == cfg.collection.rank)
    g = coll.groupBy("period", folded_supplier(cfg).alias("supplier_key")).agg(money_sum().alias("amount"))
    top = top_k_per_group(g, "period", [F.desc("amount"), F.asc("supplier_key")], k)
    return top.select("period", "rank", "supplier_key", "amount")


def fan_out_report(classified: DataFrame) -> DataFrame:
    """Per (period, route): distinct lines, rows, and the rows and money added by
    repeated rule matches."""
    per_line = classified.groupBy("period", "route", "row_no").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_all"), F.first("amount").alias("_one")
    )
    g = per_line.groupBy("period", "route").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_n").cast(T.LongType()).alias("rows"),
        F.coalesce(F.sum("_all"), F.lit(0)).alias("_a"), F.coalesce(F.sum("_one"), F.lit(0)).alias("_b"),
    )
    return g.select("period", "route", "lines", "rows", (F.col("rows") - F.col("lines")).alias("extra_rows"),
                    (F.col("_a") - F.col("_b")).cast(MONEY).alias("extra_amount"))


def entry_balance_report(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """Per (period, entry_id), ledger lines and money in against classified rows and money out.

    ``flagged`` entries have lines that were dropped or multiplied. Nulls are values of
    their own; null amounts count as 0. Lines are first compared one by one, so a large
    entry is spread over many tasks.
    """
    money = F.coalesce("amount", F.lit(0).cast(MONEY))
    side = lambda df, out: df.select("period", "entry_id", "row_no", money.alias("amount"), F.lit(out).alias("_out"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    lines = side(ledger, False).unionByName(side(classified, True)).groupBy("period", "entry_id", "row_no").agg(
        F.count_if("_out").alias("_n"),
        F.sum(F.when(~F.col("_out"), F.col("amount"))).alias("_in"),
        F.sum(F.when(F.col("_out"), F.col("amount"))).alias("_out"),
    )
    out = lines.groupBy("period", "entry_id").agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.sum("_n").alias("rows_out"),
        total("_in").alias("amount_in"),
        total("_out").alias("amount_out"),
        F.count_if(F.col("_n") == 0).alias("dropped_lines"),
        F.count_if(F.col("_n") > 1).alias("multiplied_lines"),
    )
    return out.withColumn("flagged", (F.col("dropped_lines") > 0) | (F.col("multiplied_lines") > 0))


def seen_at_first_close(ledger: DataFrame, close_day: int = 10) -> DataFrame:
    """The lines loaded by the end of ``close_day`` (1 to 28) in the month after their period.

    Lines without a period or a loading time came later.
    """
    day_after = F.date_add(F.add_months(F.trunc("period", "month"), 1), close_day)
    return ledger.where(F.col("loaded_at") < day_after.cast(ledger.schema["loaded_at"].dataType))


def period_restatement(first: DataFrame, restated: DataFrame) -> DataFrame:
    """Per (period, destination): classified amounts of the first close, of the restated one, and the change.

    Nulls are values of their own; an account that only one close has counts as 0 in the other.
    """
    side = lambda df, late: df.select("period", "destination_account", "amount", F.lit(late).alias("_late"))
    out = side(first, False).unionByName(side(restated, True)).groupBy("period", "destination_account").agg(
        money_sum(F.when(~F.col("_late"), F.col("amount"))).alias("amount_first"),
        money_sum(F.when(F.col("_late"), F.col("amount"))).alias("amount_restated"),
    )
    return out.withColumn("change", (F.col("amount_restated") - F.col("amount_first")).cast(MONEY))


def _pieces(text: Column, widths: Column) -> Column:
    """The distinct pieces of a text that have one of the given widths."""
    def cut(chars: Column) -> Column:
        at = lambda w: F.transform(chars, lambda _, i: F.concat_ws("", F.slice(chars, i + 1, w)))
        return F.flatten(F.transform(widths, at))

    # Only as the lambda's argument is the text split once, not for every piece.
    return F.array_distinct(F.flatten(F.transform(F.array(F.split(text, "")), cut)))


def cost_map_near_misses(unmatched: DataFrame, cost_map_keys: DataFrame, width: int = 5) -> DataFrame:
    """Cost-map keys found in the whole memo of collection lines that missed the cost map.

    ``unmatched`` has the lines with their ``supplier_key``. A line counts once under every
    key it nearly matches, however many chart rows repeat it. Empty memo keys match nothing.

    Lines meet only keys whose rarest piece of ``width`` characters they contain (all of a
    shorter key), so a supplier with many lines and keys, such as the blank one, doesn't
    have each compared with each. The whole key is then looked for in the memo.
    """
    lines = checkpointed(unmatched.select(
        "row_no", "amount", "supplier_key", strip_whitespace(fold_text("memo")).alias("_memo")
    ).dropDuplicates(["row_no"]))
    keys = checkpointed(cost_map_keys.where("memo_key <> ''").groupBy("supplier_key", "memo_key").agg(
        F.array_sort(F.collect_set("cost_group")).alias("cost_groups")
    ))
    size = F.least(F.length("memo_key"), F.lit(width))
    pieces = keys.select("supplier_key", "memo_key", F.explode(_pieces(F.col("memo_key"), F.array(size))).alias("piece"))
    pieces = pieces.where(F.length("piece") == F.least(F.length("memo_key"), F.lit(width)))
    common = pieces.groupBy("supplier_key", "piece").agg(F.count("*").alias("_n"))
    rarest = pieces.join(common, ["supplier_key", "piece"]).groupBy("supplier_key", "memo_key").agg(
        F.min(F.struct("_n", "piece"))["piece"].alias("piece")
    )
    widths = [r[0] for r in keys.select(size).distinct().collect()]  # at most ``width`` numbers
    memo = _pieces(F.col("_memo"), F.array(*map(F.lit, widths)).cast("array<int>"))
    held = lines.select("row_no", "supplier_key", F.explode(memo).alias("piece"))
    near = held.join(rarest, ["supplier_key", "piece"]).select("row_no", "memo_key")
    found = lines.join(near, "row_no").where(F.col("_memo").contains(F.col("memo_key")))
    found = found.groupBy("supplier_key", "memo_key").agg(F.count(F.lit(1)).alias("lines"), money_sum().alias("amount"))
    return found.join(keys, ["supplier_key", "memo_key"]).select("supplier_key", "memo_key", "cost_groups", "lines", "amount")


def conservation_check(c: Classification, with_predictions: bool = True) -> DataFrame:
    """Per period: ledger money and rows in against classified out, reconciled as
    in - dropped - merged + fan_out = out.

    dropped: excluded lines, lines not in the chart, cost-map matches without an
    override, and review rows that only wait in the queue; merged: collection rows
    collapsed as repeats; fan_out: rows (and their money) beyond the first of each ledger
    line, among cost-map matches and among the other lines' results. A line that a step
    loses has no row left to count, so its period doesn't balance.
    """
    collection = F.col("route_rank") == c.cfg.collection.rank
    parts = {
        "in": c.ledger,
        "exc": c.excluded,
        "nic": c.not_in_chart,
        "mat": c.cost_map_matches,
        "lost": c.lost_collections,
        "over": c.overridden,
        "routed": c.classified.where(collection),
        "rest": c.classified.where(~collection) if with_predictions else c.tiers,
        "out": c.classified,
    }
    if not with_predictions:
        parts["wait"] = c.tiers.where(F.col("route_rank") == c.cfg.review.rank)
    rows = reduce(
        DataFrame.unionByName,
        [df.select("period", "row_no", F.col("amount").cast(MONEY).alias("amount"), F.lit(n).alias("part")) for n, df in parts.items()],
    )
    lines = rows.groupBy("period", "part", "row_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"), F.first("amount").alias("own")
    )
    sums = {"rows": F.col("n"), "amt": F.col("amt"), "lines_rows": F.lit(1), "lines_amt": F.col("own")}
    j = lines.groupBy("period").agg(
        *[F.sum(F.when(F.col("part") == n, x)).alias(f"{n}_{k}") for n in parts for k, x in sums.items()]
    )

    def v(name: str, kind: str) -> F.Column:
        return F.coalesce(F.col(f"{name}_{kind}"), F.lit(0)) if name in parts else F.lit(0)

    def balance(kind: str):
        dropped = v("exc", kind) + v("nic", kind) + v("lost", kind) + v("wait", kind)
        merged = v("over", kind) - v("routed", kind)
        fan = v("mat", kind) - v("mat", f"lines_{kind}") + v("rest", kind) - v("rest", f"lines_{kind}")
        return v("in", kind) - dropped - merged + fan, v("out", kind)

    rows_calc, rows_out = balance("rows")
    amt_calc, amt_out = balance("amt")
    return j.select(
        "period",
        v("in", "amt").cast(MONEY).alias("amount_in"),
        amt_out.cast(MONEY).alias("amount_out"),
        v("in", "rows").cast(T.LongType()).alias("rows_in"),
        rows_out.cast(T.LongType()).alias("rows_out"),
        ((rows_calc == rows_out) & (amt_calc == amt_out)).alias("balanced"),
    )


def prediction_coverage(c: Classification, predictions: DataFrame) -> DataFrame:
    """Per period: review rows, how many have a prediction, and matched predictions
    with a null account; plus one null-period row counting orphan predictions."""
    pred = predictions.select(F.col("entry_id").alias("_pe"), F.col("adjusted_account").alias("_pa"))
    ids = pred.select("_pe").distinct()
    rev = c.review.select("period", "entry_id", "row_no")
    hit = rev.join(ids, F.col("entry_id") == F.col("_pe"), "left").withColumn("_hit", F.col("_pe").isNotNull())
    per = hit.groupBy("period").agg(
        F.count(F.lit(1)).alias("review_lines"), F.count_if("_hit").alias("predicted"),
        F.count_if(~F.col("_hit")).alias("not_predicted"),
    )
    nulls = rev.join(pred.where(F.col("_pa").isNull()), F.col("entry_id") == F.col("_pe"), "inner").groupBy(
        "period").agg(F.count(F.lit(1)).alias("null_account"))
    per = join_null_safe(per, nulls, ["period"]).select(
        "period", "review_lines", "predicted", "not_predicted",
        F.coalesce("null_account", F.lit(0)).cast(T.LongType()).alias("null_account"),
        F.lit(0).cast(T.LongType()).alias("orphans"),
    )
    review_ids = rev.select(F.col("entry_id").alias("_re")).where(F.col("_re").isNotNull()).distinct()
    orphans = pred.join(review_ids, F.col("_pe") == F.col("_re"), "left_anti").agg(
        F.count(F.lit(1)).alias("orphans"))
    zero = F.lit(0).cast(T.LongType())
    orphan_row = orphans.select(
        F.lit(None).cast(T.DateType()).alias("period"), zero.alias("review_lines"), zero.alias("predicted"),
        zero.alias("not_predicted"), zero.alias("null_account"), F.col("orphans").cast(T.LongType()),
    )
    return per.unionByName(orphan_row)


def review_backlog_by_class(review: DataFrame, class_policy: DataFrame) -> DataFrame:
    """Per (period, class): review rows and money, and whether the class has any policy row."""
    g = review.groupBy("period", "class_name").agg(F.count(F.lit(1)).alias("lines"), money_sum().alias("amount"))
    classes = class_policy.select(F.col("class_name").alias("_pc")).where(F.col("_pc").isNotNull()).distinct()
    j = g.join(classes, F.col("class_name") == F.col("_pc"), "left")
    return j.select("period", "class_name", "lines", "amount", F.col("_pc").isNotNull().alias("has_policy"))


def package_trend(packages: DataFrame, first_period) -> DataFrame:
    """Per (package, period): amount after reclassification and its change from the
    package's previous calendar month (missing month = 0; first month of the data null).

    A lag over each package's periods: the input is already aggregated, so a
    window holds one row per period of one package, and the report reads its
    input once.
    """
    w = Window.partitionBy("package").orderBy("period")
    cur = packages.select("package", "period", "amount_after")
    prev_period, prev_amount = F.lag("period").over(w), F.lag("amount_after").over(w)
    month_before = F.when(prev_period == F.add_months("period", -1), prev_amount).otherwise(F.lit(0))
    first = F.col("period").isNull() | (F.col("period") == F.lit(first_period))
    change = F.when(first, F.lit(None)).otherwise(F.col("amount_after") - month_before)
    return cur.select("package", "period", "amount_after", change.cast(MONEY).alias("change"))


def cost_center_exception_trend(exceptions: DataFrame) -> DataFrame:
    """Per unregistered cost center: periods reported, first and last, total amount."""
    return exceptions.groupBy("code").agg(
        F.count_distinct("period").alias("periods"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"), money_sum().alias("amount"),
    )


def supplier_key_collisions(keyed: DataFrame) -> DataFrame:
    """Per supplier key: distinct raw spellings (null counted as one) and lines;
    only keys reached by two or more spellings."""
    g = keyed.groupBy("supplier_key").agg(
        (F.count_distinct("supplier") + F.max(F.col("supplier").isNull().cast("int"))).alias("spellings"),
        F.count(F.lit(1)).alias("lines"),
    )
    return g.where(F.col("spellings") >= 2).select(
        "supplier_key", F.col("spellings").cast(T.LongType()).alias("spellings"), "lines"
    )


def approx_distinct_suppliers(classified: DataFrame, cfg: CloseConfig, rsd: float = 0.01) -> DataFrame:
    """Per (period, route): HyperLogLog++ estimate of distinct folded suppliers."""
    return classified.groupBy("period", "route").agg(
        F.approx_count_distinct(folded_supplier(cfg), rsd).cast(T.DoubleType()).alias("suppliers")
    )


def approx_amount_quantiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: exact row count and approximate median and 90th percentile of amounts."""
    x = classified.where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast(T.DoubleType()), [0.5, 0.9], accuracy)
    g = x.groupBy("route").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select("route", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
