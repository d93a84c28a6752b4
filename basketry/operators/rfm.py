"""Recency, frequency and monetary (RFM) measures, scores, segments and grids."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between
from basketry.functions.scoring import bin_score
from basketry.functions.stats import exact_percentiles, exact_sum, lower_median

# Inclusive upper bounds of the fixed score bins and the score of each bin;
# a value above every bound (or NULL) takes the last score.
RECENCY_BOUNDS, RECENCY_SCORES, RECENCY_ELSE = (14, 30, 60, 180), (5, 4, 3, 2), 1
FREQUENCY_BOUNDS, FREQUENCY_SCORES, FREQUENCY_ELSE = (1, 2, 4, 6), (1, 2, 3, 4), 5
MONETARY_BOUNDS, MONETARY_SCORES, MONETARY_ELSE = (250, 500, 1000, 2000), (1, 2, 3, 4), 5

# Named segments of the recency-score x frequency-score grid: (label, R scores, F scores).
GRID_SEGMENTS = [
    ("VIPs", (2, 3, 4, 5), (4, 5)),
    ("Good old friends", (1,), (3, 4, 5)),
    ("Potential loyalists", (2, 3, 4, 5), (3,)),
    ("Need to focus", (1, 2, 3, 4, 5), (2,)),
    ("New customers", (4, 5), (1,)),
    ("Hibernating", (1, 2, 3), (1,)),
]


def rfm_measures(lines: DataFrame, customer: str = "customer_id", order: str = "order_id",
                 ts: str = "order_purchase_timestamp", amount: str = "price",
                 as_of: date | None = None) -> DataFrame:
    """Per customer: last purchase, recency in calendar days to ``as_of`` (by default the
    latest purchase of the whole input), distinct orders, and summed amount with NULL as 0.

    The anchor is a one-row aggregate of the per-customer rows used as a
    scalar subquery, so it never travels through the driver.
    """
    per = lines.groupBy(customer).agg(
        F.max(ts).alias("last_purchase"),
        F.count_distinct(order).alias("frequency"),
        F.coalesce(exact_sum(amount), F.lit(0.0)).alias("monetary"))
    # The latest purchase of the input is the latest of the customers' last
    # purchases (the NULL customer is a group too). The anchor aggregates every
    # measure of ``per`` so that its plan equals the one the rows need, and
    # the join and shuffle beneath both are run once and reused.
    return with_recency(per, as_of)


def with_recency(per: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``recency`` to customers' measures: days to ``as_of``, or to the latest purchase of all."""
    anchor = per.agg(F.struct(F.max("last_purchase").alias("latest"), F.max("frequency").alias("f"),
                              F.max("monetary").alias("m"))).scalar().getField("latest") \
        if as_of is None else F.lit(as_of)
    customer = [c for c in per.columns if c not in ("last_purchase", "frequency", "monetary")]
    return per.select(*customer, "last_purchase", days_between(F.col("last_purchase"), anchor).alias("recency"),
                      "frequency", "monetary")


def rfm_line_measures(paid: DataFrame) -> DataFrame:
    """Per customer over paid lines: last purchase, row count and price total."""
    return paid.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum("price").alias("monetary"))


def recency_as_of(measures: DataFrame, as_of: date | str | None = None,
                  ts: str = "last_purchase") -> DataFrame:
    """Add ``recency``: calendar days from the last purchase to ``as_of`` (today by default)."""
    anchor = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return measures.withColumn("recency", days_between(F.col(ts), anchor))


def score_columns(recency: str = "recency", frequency: str = "frequency",
                  monetary: str = "monetary", scale: float = 1.0,
                  recency_bounds: Sequence[float] = RECENCY_BOUNDS,
                  frequency_bounds: Sequence[float] = FREQUENCY_BOUNDS,
                  monetary_bounds: Sequence[float] = MONETARY_BOUNDS) -> dict[str, Column]:
    """R, F and M scores 1-5 from four inclusive upper bounds each; ``scale`` multiplies
    the monetary bounds for other currencies or price levels."""
    return {
        "R_score": bin_score(F.col(recency), recency_bounds, RECENCY_SCORES, RECENCY_ELSE),
        "F_score": bin_score(F.col(frequency), frequency_bounds, FREQUENCY_SCORES, FREQUENCY_ELSE),
        "M_score": bin_score(F.col(monetary), [b * scale for b in monetary_bounds],
                             MONETARY_SCORES, MONETARY_ELSE),
    }


def rfm_bin_scores(rfm: DataFrame, **bounds: Sequence[float]) -> DataFrame:
    """Add R, F, M scores and their sum ``RFM_score`` (3-15); ``bounds`` as in ``score_columns``."""
    if "recency" not in rfm.columns:
        raise ValueError("RFM scoring needs a 'recency' column")
    scored = rfm.withColumns(score_columns(**bounds))
    return scored.withColumn("RFM_score", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int"))


def rfm_code(rfm: DataFrame) -> DataFrame:
    """Add R, F, M scores combined by position: ``RFM_score`` = 100R + 10F + M."""
    scored = rfm.withColumns(score_columns())
    return scored.withColumn(
        "RFM_score", (F.col("R_score") * 100 + F.col("F_score") * 10 + F.col("M_score")).cast("int"))


def segment_scores(scored: DataFrame) -> DataFrame:
    """Segment from R and F scores: VIP, Loyal, At Risk or Potential (first match)."""
    r, f = F.col("R_score"), F.col("F_score")
    return scored.withColumn(
        "segment",
        F.when((r >= 4) & (f >= 4), "VIP").when((r >= 3) & (f >= 3), "Loyal")
        .when(r <= 2, "At Risk").otherwise("Potential"))


def segment_activity(rfm: DataFrame) -> DataFrame:
    """Segment from activity: more than one order VIP, recent (< 60 days) Loyal, else Normal."""
    return rfm.withColumn(
        "segment",
        F.when(F.col("frequency") > 1, "VIP").when(F.col("recency") < 60, "Loyal").otherwise("Normal"))


def rfm_segments(silver: DataFrame, as_of: date | None = None, **bounds: Sequence[float]) -> DataFrame:
    """Gold RFM table: measures, scores summed, and score segment. ``as_of`` as in
    ``rfm_measures``, ``bounds`` as in ``score_columns``."""
    return scored_segments(rfm_measures(silver, as_of=as_of), **bounds)


def scored_segments(measures: DataFrame, **bounds: Sequence[float]) -> DataFrame:
    """Gold RFM rows from customers' measures."""
    scored = segment_scores(rfm_bin_scores(measures, **bounds))
    return scored.select("customer_id", "last_purchase", "recency", "frequency", "monetary",
                         "R_score", "F_score", "M_score", "RFM_score", "segment")


def _quantile_score(value: Column, cuts: Sequence[Column], reverse: bool) -> Column:
    n = len(cuts) + 1
    expr = None
    for i, cut in enumerate(cuts):
        score = n - i if reverse else i + 1
        expr = F.when(value <= cut, score) if expr is None else expr.when(value <= cut, score)
    return expr.otherwise(1 if reverse else n).cast("int")


def rfm_quartile_scores(rfm: DataFrame) -> DataFrame:
    """Scores 1-4 from exact quartiles of each measure (a value equal to a cut
    joins the lower bucket), recency reversed, and their sum ``RFM_Score``.

    The cuts come from a distributed exact percentile and reach the rows as
    one scalar subquery; empty input gives cuts of 0."""
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    measures = [("recency", "recency_score", True), ("frequency", "frequency_score", False),
                ("monetary", "monetary_score", False)]
    # All three measures are stacked so one grouped percentile pass serves them.
    stacked = rfm.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m, _, _ in measures])))
    cuts = exact_percentiles(stacked, "value", probs, group_cols=["measure"])
    # One row holding every cut, read through a single scalar subquery.
    wide = cuts.agg(F.struct(*[
        F.struct(*[F.max(F.when(F.col("measure") == m, F.col(q))).cast("double").alias(q) for q in probs]).alias(m)
        for m, _, _ in measures])).scalar()
    # Attached once as a column, so the nine references share one subquery.
    out = rfm.withColumn("_cuts", wide)
    for measure, name, reverse in measures:
        cut_cols = [F.coalesce(F.col("_cuts").getField(measure).getField(q), F.lit(0.0)) for q in probs]
        out = out.withColumn(name, _quantile_score(F.col(measure), cut_cols, reverse))
    return out.drop("_cuts").withColumn(
        "RFM_Score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int"))


def rfm_quintile_scores(rfm: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Scores from approximate quintile cuts with equal cuts merged.

    With b the number of distinct cuts <= the value (a value equal to a cut
    joins the upper bucket), frequency and monetary score b + 1 and recency
    5 - b. ``rfm_segment`` joins the three digits, recency first. The cuts are
    mergeable sketches, one per measure, built together in one aggregate.
    """
    accuracy = int(round(1 / relative_error))
    measures = [("recency", "recency_score", True), ("frequency", "frequency_score", False),
                ("monetary", "monetary_score", False)]
    # The three sketches are built in one pass and read through one scalar subquery.
    cuts = rfm.agg(F.struct(*[F.array_distinct(F.percentile_approx(
        F.col(m).cast("double"), [0.2, 0.4, 0.6, 0.8], accuracy)).alias(m) for m, _, _ in measures])).scalar()
    # Attached once as a column, so the twelve references share one subquery.
    out = rfm.withColumn("_cuts", cuts)
    for measure, name, reverse in measures:
        mine = F.col("_cuts").getField(measure)
        value = F.col(measure).cast("double")
        b = sum((F.when(F.get(mine, i) <= value, 1).otherwise(0) for i in range(4)), F.lit(0))
        out = out.withColumn(name, (F.lit(5) - b if reverse else b + 1).cast("int"))
    out = out.drop("_cuts")
    return out.withColumn("rfm_segment", F.concat(
        F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"),
        F.col("monetary_score").cast("string")))


def segment_grid(scored: DataFrame) -> DataFrame:
    """Name each customer's cell of the recency x frequency score grid."""
    r, f = F.col("R_score"), F.col("F_score")
    label = None
    for name, rs, fs in GRID_SEGMENTS:
        cond = r.isin(*rs) & f.isin(*fs)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return scored.withColumns({
        "Segment_code": (r * 10 + f).cast("string"),
        "Segment": label,
    })


def _grid(values: DataFrame, value: Column | None, how: str) -> DataFrame:
    """Pivot of F_score rows by R_score columns r1..r5, empty cells 0."""
    grouped = values.groupBy("F_score")
    if how == "count":
        aggs = [F.count_if(F.col("R_score") == r).cast("long").alias(f"r{r}") for r in range(1, 6)]
    elif how == "sum":
        aggs = [F.coalesce(F.sum(F.when(F.col("R_score") == r, value)), F.lit(0.0)).alias(f"r{r}")
                for r in range(1, 6)]
    else:
        aggs = [F.coalesce(F.avg(F.when(F.col("R_score") == r, value)), F.lit(0.0)).alias(f"r{r}")
                for r in range(1, 6)]
    return grouped.agg(*aggs).orderBy("F_score")


def grid_count(scored: DataFrame) -> DataFrame:
    """Customers per cell; the five R columns are written out so no job discovers them."""
    return _grid(scored, None, "count")


def grid_sum(scored: DataFrame) -> DataFrame:
    return _grid(scored, F.col("monetary").cast("double"), "sum")


def grid_mean(scored: DataFrame) -> DataFrame:
    return _grid(scored, F.col("monetary").cast("double"), "mean")


def grid_median(scored: DataFrame) -> DataFrame:
    """Exact lower median of monetary per cell, pivoted like the other grids."""
    cells = lower_median(scored, "monetary", ["F_score", "R_score"], "median")
    rows = scored.select("F_score").distinct()
    wide = cells.groupBy("F_score").agg(*[
        F.max(F.when(F.col("R_score") == r, F.col("median"))).cast("double").alias(f"r{r}")
        for r in range(1, 6)])
    return (rows.join(wide, "F_score", "left")
            .select("F_score", *[F.coalesce(F.col(f"r{r}"), F.lit(0.0)).alias(f"r{r}") for r in range(1, 6)])
            .orderBy("F_score"))


def code_summary(coded: DataFrame, approximate: bool = False, relative_error: float = 1e-4) -> DataFrame:
    """Per RFM code: customers, and the sum, mean and (lower) median of monetary.

    The exact median is a distributed exact percentile; the approximate one a
    mergeable sketch whose rank error is at most ``relative_error`` x n."""
    m = F.col("monetary").cast("double")
    base = [F.count("*").alias("count"), F.sum(m).alias("monetary_sum"), F.avg(m).alias("monetary_mean")]
    if approximate:
        accuracy = int(round(1 / relative_error))
        agg = coded.groupBy("RFM_score").agg(
            *base, F.percentile_approx(m, 0.5, accuracy).alias("monetary_median"))
    else:
        med = lower_median(coded, "monetary", ["RFM_score"], "monetary_median")
        agg = coded.groupBy("RFM_score").agg(*base).join(med, "RFM_score", "left")
    return agg.select("RFM_score", "count", "monetary_sum", "monetary_mean",
                      F.col("monetary_median").cast("double").alias("monetary_median")).orderBy("RFM_score")


def segment_profile(named: DataFrame) -> DataFrame:
    """Per named segment: rounded means, truncated lower medians, rounded monetary
    total and count of non-NULL monetary, all integers."""
    measures = ["recency", "frequency", "monetary"]
    agg = named.groupBy("Segment").agg(
        *[F.round(F.avg(F.col(m).cast("double"))).cast("long").alias(f"{m}_mean") for m in measures],
        F.round(F.sum(F.col("monetary").cast("double"))).cast("long").alias("monetary_sum"),
        F.count("monetary").alias("count"))
    # The three measures are stacked so one grouped percentile pass serves them.
    stacked = named.select("Segment", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))
    medians = exact_percentiles(stacked, "value", {"median": 0.5}, group_cols=["Segment", "measure"])
    med = medians.groupBy(F.col("Segment").alias("_seg")).agg(*[
        F.max(F.when(F.col("measure") == m, F.col("median"))).cast("long").alias(f"{m}_median")
        for m in measures])
    agg = agg.join(med, agg["Segment"].eqNullSafe(med["_seg"]), "left").drop("_seg")
    return agg.select("Segment", "recency_mean", "recency_median", "frequency_mean", "frequency_median",
                      "monetary_mean", "monetary_median", "monetary_sum", "count").orderBy("Segment")


def segment_share(profile: DataFrame) -> DataFrame:
    """Customers per segment, their rounded share in percent, and the VIP flag.
    The window spans the segment profile, one row per segment."""
    total = F.sum("count").over(Window.partitionBy())
    return profile.select(
        "Segment", F.col("count").alias("customer_count"),
        F.round(F.try_divide(F.col("count") * 100.0, total)).cast("double").alias("percentage"),
        (F.col("Segment") == F.lit("VIPs")).alias("is_vip"),
    ).orderBy("customer_count", "Segment")


def segment_revenue_share(profile: DataFrame) -> DataFrame:
    """Monetary total per segment and its truncated share in percent, smallest first."""
    total = F.sum("monetary_sum").over(Window.partitionBy())
    return profile.select(
        "Segment", "monetary_sum",
        F.floor(F.try_divide(F.col("monetary_sum") * 100.0, total)).cast("long").alias("percentage"),
    ).orderBy("monetary_sum", "Segment")


def segment_summary(gold: DataFrame) -> DataFrame:
    """Customers per score segment and what they are worth: count, monetary
    total and mean, mean recency and frequency; largest segment first."""
    return gold.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").alias("monetary_sum"),
        F.avg("monetary").alias("monetary_mean"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
    ).orderBy(F.col("customers").desc(), F.col("segment").asc())


def segment_migration(silver: DataFrame) -> DataFrame:
    """Customers by segment at the end of the month before and of each month.

    Segments follow ``segment_scores`` on the purchases up to each month's last
    day; ``New`` stands for customers without an earlier purchase. An order
    counts in the month of its purchase time. Purchases are first summed up per customer and month,
    and each sum stands until the customer's next month with a purchase, so a
    customer never has more rows than there are months.
    """
    per_month = silver.where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", F.trunc("order_purchase_timestamp", "month").alias("first")) \
        .agg(F.count_distinct("order_id").alias("orders"), F.max("order_purchase_timestamp").alias("last_purchase"))
    history = Window.partitionBy("customer_id").orderBy("first")
    until = F.coalesce(F.add_months(F.lead("first").over(history), -1), F.col("latest"))
    standing = per_month.withColumn("latest", per_month.agg(F.max("first")).scalar()) \
        .withColumns({"frequency": F.sum("orders").over(history), "until": until}) \
        .withColumn("month", F.explode(F.sequence("first", "until", F.expr("interval 1 month"))))
    measured = standing.withColumn("recency", days_between(F.col("last_purchase"), F.last_day("month")))
    scores = score_columns()
    scored = segment_scores(measured.withColumns({name: scores[name] for name in ("R_score", "F_score")}))
    before = F.lag("segment", 1, "New").over(Window.partitionBy("customer_id").orderBy("month"))
    return scored.select(F.date_format("month", "yyyyMM").alias("month"), before.alias("from_segment"),
                         F.col("segment").alias("to_segment")) \
        .groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
