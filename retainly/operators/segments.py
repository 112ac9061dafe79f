"""Churn by segment: grouped counts, churned counts and rates.

Every operator here is one hash aggregate with map-side partial aggregation,
so a hot segment (one contract type may hold most rows) only costs one
partial row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.functions.columns import churn_flag, churned, nan_to_null, present, rate_pct
from retainly.functions.distributed import exact_medians, exact_percentiles


def churn_counts(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows and churned rows per key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"),
                                 F.sum(churn_flag()).cast("long").alias("churned"))


def churn_by(df: DataFrame, key: str, digits: int | None = 2, half_even: bool = False,
             drop_null: bool = False, rate_name: str = "churn_rate_pct") -> DataFrame:
    src = df.where(F.col(key).isNotNull()) if drop_null else df
    counts = churn_counts(src, [key])
    return counts.withColumn(rate_name, rate_pct(F.col("churned"), F.col("total"), digits,
                                                 half_even))


def churn_overall(raw: DataFrame) -> DataFrame:
    out = raw.agg(F.count(F.lit(1)).alias("total_customers"),
                  F.coalesce(F.sum(churn_flag()), F.lit(0)).cast("long").alias("churned"))
    return out.withColumn("churn_rate_pct",
                          rate_pct(F.col("churned"), F.col("total_customers"), 2))


def churn_by_contract(raw: DataFrame) -> DataFrame:
    return (churn_by(raw, "Contract").select("Contract", "total", "churned", "churn_rate_pct")
            .orderBy(F.desc("churn_rate_pct")))


def churn_by_internet(raw: DataFrame) -> DataFrame:
    return churn_by(raw, "InternetService").select("InternetService", "total",
                                                   "churn_rate_pct")


def churn_by_payment(raw: DataFrame) -> DataFrame:
    return churn_by(raw, "PaymentMethod").select("PaymentMethod", "total", "churn_rate_pct")


def sql_tenure_bucket(t: Column) -> Column:
    """Closed integer ranges; anything else, including gaps such as 6.5, is '4+ years'."""
    return (F.when(t.between(0, 6), "0-6 months").when(t.between(7, 12), "7-12 months")
            .when(t.between(13, 24), "1-2 years").when(t.between(25, 48), "2-4 years")
            .otherwise("4+ years"))


def churn_by_tenure_sql(raw: DataFrame) -> DataFrame:
    t = F.col("tenure")
    src = raw.where(t.isNotNull()).withColumn("tenure_bucket", sql_tenure_bucket(t))
    out = churn_counts(src, ["tenure_bucket"])
    return out.select("tenure_bucket", "total",
                      rate_pct(F.col("churned"), F.col("total"), 2).alias("churn_rate_pct"))


def cohort_month(t: Column) -> Column:
    return (F.when(t == 0, "Month 1").when(t == 1, "Month 2").when(t == 2, "Month 3")
            .otherwise("Month 4+"))


def churn_by_cohort_month(raw: DataFrame) -> DataFrame:
    out = churn_counts(raw.withColumn("cohort_month", cohort_month(F.col("tenure"))),
                       ["cohort_month"])
    return out.select("cohort_month", "total",
                      rate_pct(F.col("churned"), F.col("total"), 2).alias("churn_rate_pct"))


def charges_by_churn(raw: DataFrame) -> DataFrame:
    src = raw.where(F.col("MonthlyCharges").isNotNull() & F.col("tenure").isNotNull())
    return src.groupBy("Churn").agg(
        F.round(F.avg("MonthlyCharges"), 2).alias("avg_monthly_charges"),
        F.round(F.avg("tenure"), 1).alias("avg_tenure_months"))


def report_contract_stats(raw: DataFrame) -> DataFrame:
    out = churn_by(raw, "Contract", digits=1, half_even=True, drop_null=True,
                   rate_name="churn_rate")
    badge = (F.when(F.col("churn_rate") > 35, "HIGH").when(F.col("churn_rate") > 10, "MEDIUM")
             .otherwise("LOW"))
    return out.select("Contract", "total", "churned", "churn_rate", badge.alias("badge")) \
        .orderBy(F.desc("churn_rate"))


def report_payment_stats(raw: DataFrame) -> DataFrame:
    out = churn_by(raw, "PaymentMethod", digits=1, half_even=True, drop_null=True,
                   rate_name="churn_rate")
    return out.select("PaymentMethod", "total", "churned", "churn_rate") \
        .orderBy(F.desc("churn_rate"))


def _fixed_buckets(spark, labels: Sequence[str], name: str) -> DataFrame:
    return spark.createDataFrame([(i, label) for i, label in enumerate(labels)],
                                 f"_order int, {name} string")


def _right_closed(value: Column, edges: Sequence[float], labels: Sequence[str],
                  include_lowest: bool) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]] holding ``value``; null outside."""
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        low_ok = (value >= lo) if (i == 0 and include_lowest) else (value > lo)
        cond = low_ok & (value <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


REPORT_TENURE_EDGES = (0, 6, 12, 24, 48, 72)
# Weekly report tenure bucket labels (with an en dash).
REPORT_TENURE_LABELS = ("0–6 months", "7–12 months", "1–2 years", "2–4 years", "4–6 years")
VIZ_TENURE_LABELS = ("0-6m", "6-12m", "1-2y", "2-4y", "4-6y")
CHARGE_EDGES = (0, 35, 65, 85, 120)
CHARGE_LABELS = ("Low (<35)", "Mid (35-65)", "High (65-85)", "Very High (85+)")


def _binned_rates(df: DataFrame, value: Column, edges, labels, include_lowest: bool,
                  name: str, digits: int | None, half_even: bool,
                  keep_counts: bool, rate_name: str) -> DataFrame:
    binned = df.withColumn(name, _right_closed(value, edges, labels, include_lowest)) \
        .where(F.col(name).isNotNull())
    counts = churn_counts(binned, [name])
    # Every bin appears even when empty: the five or four labels are a fixed
    # list, joined by broadcast.
    frame = _fixed_buckets(df.sparkSession, labels, name)
    out = frame.join(counts, name, "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    churned_n = F.coalesce(F.col("churned"), F.lit(0)).cast("long")
    rate = rate_pct(churned_n, total, digits, half_even)
    cols = [F.col(name)]
    if keep_counts:
        cols += [total.alias("total"), churned_n.alias("churned")]
    return out.orderBy("_order").select(*cols, rate.alias(rate_name))


def report_tenure_stats(raw: DataFrame) -> DataFrame:
    """Right-closed tenure bins, lowest edge included, null tenure as 0, empty bins kept."""
    t = F.coalesce(nan_to_null("tenure"), F.lit(0.0))
    return _binned_rates(raw, t, REPORT_TENURE_EDGES, REPORT_TENURE_LABELS, True,
                         "tenure_bucket", 1, True, True, "churn_rate")


def viz_tenure_rate(raw: DataFrame) -> DataFrame:
    """Right-closed tenure bins with the lowest edge open; null tenure left out."""
    return _binned_rates(raw, nan_to_null("tenure"), REPORT_TENURE_EDGES, VIZ_TENURE_LABELS,
                         False, "tenure_bucket", None, False, False, "churn_rate")


def viz_charges_tier_rate(raw: DataFrame) -> DataFrame:
    """Monthly charge tiers (missing charges set to the exact median), lowest edge open."""
    med = exact_medians(raw, ["MonthlyCharges"]).select(F.col("MonthlyCharges").alias("_med"))
    filled = raw.crossJoin(F.broadcast(med)).withColumn(
        "_charges", F.coalesce(nan_to_null("MonthlyCharges"), F.col("_med")))
    return _binned_rates(filled, F.col("_charges"), CHARGE_EDGES, CHARGE_LABELS, False,
                         "charges_tier", None, False, False, "churn_rate")


def viz_contract_rate(raw: DataFrame) -> DataFrame:
    return churn_by(raw, "Contract", digits=None, drop_null=True, rate_name="churn_rate") \
        .select("Contract", "churn_rate")


def contingency(raw: DataFrame, key: str, label: str = "Churn") -> DataFrame:
    """Counts of ``key`` x ``label`` over rows where both are non-null, zeros included.

    The pair counts come from one hash aggregate; the grid of all pairs is
    the output itself (|R| x |K| rows), built from the two distinct-value
    frames. No broadcast is forced: adaptive execution picks one only after
    measuring the label frame at run time.
    """
    src = raw.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = src.groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(key).distinct()
    labels = counts.select(label).distinct()
    grid = rows.crossJoin(labels)
    return grid.join(counts, [key, label], "left").select(
        key, label, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def contingency_contract(raw: DataFrame) -> DataFrame:
    return contingency(raw, "Contract")


def contingency_internet(raw: DataFrame) -> DataFrame:
    return contingency(raw, "InternetService")


def charges_stats_by_contract(raw: DataFrame) -> DataFrame:
    m = nan_to_null("MonthlyCharges")
    return raw.where(F.col("Contract").isNotNull()).groupBy("Contract").agg(
        F.bround(F.avg(m), 2).alias("mean_charges"),
        F.bround(F.stddev_samp(m), 2).alias("std_charges"),
        F.count(m).alias("n_charges"))


def charges_boxplot_by_contract(raw: DataFrame) -> DataFrame:
    """Box plot figures per contract: exact quartiles, 1.5-IQR whiskers, outliers.

    Quartiles come from the value histogram (``exact_percentiles``); the fences
    are joined back to the histogram (not to the rows) to find the whiskers
    and count outliers.
    """
    src = raw.where(F.col("Contract").isNotNull() & present("MonthlyCharges")).select(
        "Contract", F.col("MonthlyCharges").alias("c"))
    q = exact_percentiles(src, "c", [0.25, 0.5, 0.75], ["Contract"], ["q1", "median", "q3"])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    hist = src.groupBy("Contract", "c").agg(F.count(F.lit(1)).alias("_n"))
    # One row per contract text; adaptive execution broadcasts it once it has
    # measured it small.
    joined = hist.join(q.select("Contract", "_lo", "_hi"), "Contract")
    inside = (F.col("c") >= F.col("_lo")) & (F.col("c") <= F.col("_hi"))
    w = joined.groupBy("Contract").agg(
        F.min(F.when(inside, F.col("c"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("c"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("_n")).otherwise(0)).cast("long").alias("n_outliers"))
    return q.join(w, "Contract").select("Contract", "q1", "median", "q3", "whisker_low",
                                        "whisker_high", "n_outliers")


def segment_rate_ratio(raw: DataFrame) -> DataFrame:
    """Churn multiples: month-to-month vs two-year, new (<6 months) vs long (48-72]."""
    c, t, y = F.col("Contract"), nan_to_null("tenure"), churned()

    def rate(cond):
        return F.try_divide(F.lit(100.0) * F.count_if(cond & y).cast("double"),
                            F.count_if(cond).cast("double"))
    out = raw.agg(rate(c == "Month-to-month").alias("m2m_rate"),
                  rate(c == "Two year").alias("two_year_rate"),
                  rate((t >= 0) & (t < 6)).alias("new_rate"),
                  rate((t > 48) & (t <= 72)).alias("long_rate"))
    return out.select("m2m_rate", "two_year_rate",
                      F.try_divide("m2m_rate", "two_year_rate").alias("contract_ratio"),
                      "new_rate", "long_rate",
                      F.try_divide("new_rate", "long_rate").alias("tenure_ratio"))


def segment_compound(raw: DataFrame) -> DataFrame:
    flags = raw.select(
        F.coalesce(F.col("InternetService") == "Fiber optic", F.lit(False)).alias("fiber"),
        F.coalesce(F.col("PaymentMethod") == "Electronic check", F.lit(False)).alias("echeck"),
        F.coalesce(nan_to_null("tenure") < 6, F.lit(False)).alias("short_tenure"),
        "Churn")
    out = churn_counts(flags, ["fiber", "echeck", "short_tenure"])
    return out.withColumn("churn_rate_pct", rate_pct(F.col("churned"), F.col("total"), 2))


def churn_rate_by_extract_week(raw: DataFrame) -> DataFrame:
    from retainly.functions.columns import utc_floor
    out = churn_counts(raw.withColumn("week", utc_floor("extracted_at", "week")), ["week"])
    return out.withColumn("churn_rate_pct", rate_pct(F.col("churned"), F.col("total"), 2))


def class_distribution(clean: DataFrame) -> DataFrame:
    """Rows per churn class before balancing, and after balancing to parity."""
    before = clean.groupBy(F.col("Churn").alias("churn")).agg(
        F.count(F.lit(1)).alias("n"))
    top = before.agg(F.max("n").alias("_max"))
    after = before.crossJoin(F.broadcast(top)).select("churn", F.col("_max").alias("n"))
    return (before.select(F.lit("before").alias("stage"), "churn", "n")
            .unionByName(after.select(F.lit("after").alias("stage"), "churn", "n")))


# Check SQL (DuckDB dialect) stating what each segment query returns; the
# test suite runs it over the same Parquet tables and compares.
_CHURNED_SQL = "coalesce(Churn = 'Yes', false)"

CHURN_OVERALL_SQL = f"""
SELECT count(*)::BIGINT AS total_customers,
       coalesce(sum(({_CHURNED_SQL})::INT), 0)::BIGINT AS churned,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / nullif(count(*), 0), 2)::DOUBLE AS churn_rate_pct
FROM subscribers"""

CHURN_BY_CONTRACT_SQL = f"""
SELECT Contract, count(*)::BIGINT AS total, sum(({_CHURNED_SQL})::INT)::BIGINT AS churned,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers GROUP BY Contract ORDER BY churn_rate_pct DESC"""

CHURN_BY_TENURE_SQL_SQL = f"""
SELECT CASE WHEN tenure BETWEEN 0 AND 6 THEN '0-6 months'
            WHEN tenure BETWEEN 7 AND 12 THEN '7-12 months'
            WHEN tenure BETWEEN 13 AND 24 THEN '1-2 years'
            WHEN tenure BETWEEN 25 AND 48 THEN '2-4 years'
            ELSE '4+ years' END AS tenure_bucket,
       count(*)::BIGINT AS total,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers WHERE tenure IS NOT NULL GROUP BY 1"""

CHURN_BY_INTERNET_SQL = f"""
SELECT InternetService, count(*)::BIGINT AS total,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers GROUP BY 1"""

CHURN_BY_PAYMENT_SQL = f"""
SELECT PaymentMethod, count(*)::BIGINT AS total,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers GROUP BY 1"""

CHARGES_BY_CHURN_SQL = """
SELECT Churn, round(avg(MonthlyCharges), 2)::DOUBLE AS avg_monthly_charges,
       round(avg(tenure), 1)::DOUBLE AS avg_tenure_months
FROM subscribers WHERE MonthlyCharges IS NOT NULL AND tenure IS NOT NULL GROUP BY Churn"""

CHURN_BY_COHORT_MONTH_SQL = f"""
SELECT CASE WHEN tenure = 0 THEN 'Month 1' WHEN tenure = 1 THEN 'Month 2'
            WHEN tenure = 2 THEN 'Month 3' ELSE 'Month 4+' END AS cohort_month,
       count(*)::BIGINT AS total,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers GROUP BY 1"""

REPORT_CONTRACT_STATS_SQL = f"""
SELECT Contract, total, churned, churn_rate,
       CASE WHEN churn_rate > 35 THEN 'HIGH' WHEN churn_rate > 10 THEN 'MEDIUM' ELSE 'LOW' END AS badge
FROM (SELECT Contract, count(*)::BIGINT AS total, sum(({_CHURNED_SQL})::INT)::BIGINT AS churned,
             round_even(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 1)::DOUBLE AS churn_rate
      FROM subscribers WHERE Contract IS NOT NULL GROUP BY Contract)"""

REPORT_PAYMENT_STATS_SQL = f"""
SELECT PaymentMethod, count(*)::BIGINT AS total, sum(({_CHURNED_SQL})::INT)::BIGINT AS churned,
       round_even(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 1)::DOUBLE AS churn_rate
FROM subscribers WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod"""

REPORT_TENURE_STATS_SQL = f"""
WITH b AS (SELECT * FROM (VALUES ('0–6 months', -1e300, 6), ('7–12 months', 6, 12),
                                 ('1–2 years', 12, 24), ('2–4 years', 24, 48),
                                 ('4–6 years', 48, 72)) t(tenure_bucket, lo, hi)),
r AS (SELECT coalesce(tenure, 0) AS t, ({_CHURNED_SQL})::INT AS y FROM subscribers)
SELECT tenure_bucket, count(r.t)::BIGINT AS total, coalesce(sum(r.y), 0)::BIGINT AS churned,
       round_even(100.0 * sum(r.y) / nullif(count(r.t), 0), 1)::DOUBLE AS churn_rate
FROM b LEFT JOIN r ON r.t > b.lo AND r.t <= b.hi AND r.t >= 0 GROUP BY tenure_bucket"""

VIZ_TENURE_RATE_SQL = f"""
WITH b AS (SELECT * FROM (VALUES ('0-6m', 0, 6), ('6-12m', 6, 12), ('1-2y', 12, 24),
                                 ('2-4y', 24, 48), ('4-6y', 48, 72)) t(tenure_bucket, lo, hi)),
r AS (SELECT tenure AS t, ({_CHURNED_SQL})::INT AS y FROM subscribers WHERE tenure IS NOT NULL)
SELECT tenure_bucket, (100.0 * sum(r.y) / nullif(count(r.t), 0))::DOUBLE AS churn_rate
FROM b LEFT JOIN r ON r.t > b.lo AND r.t <= b.hi GROUP BY tenure_bucket"""

VIZ_CHARGES_TIER_RATE_SQL = f"""
WITH m AS (SELECT median(MonthlyCharges) AS med FROM subscribers),
b AS (SELECT * FROM (VALUES ('Low (<35)', 0, 35), ('Mid (35-65)', 35, 65),
                            ('High (65-85)', 65, 85), ('Very High (85+)', 85, 120))
      t(charges_tier, lo, hi)),
r AS (SELECT coalesce(MonthlyCharges, m.med) AS c, ({_CHURNED_SQL})::INT AS y
      FROM subscribers, m)
SELECT charges_tier, (100.0 * sum(r.y) / nullif(count(r.c), 0))::DOUBLE AS churn_rate
FROM b LEFT JOIN r ON r.c > b.lo AND r.c <= b.hi GROUP BY charges_tier"""

VIZ_CONTRACT_RATE_SQL = f"""
SELECT Contract, (100.0 * sum(({_CHURNED_SQL})::INT) / count(*))::DOUBLE AS churn_rate
FROM subscribers WHERE Contract IS NOT NULL GROUP BY Contract"""


def _contingency_sql(key: str) -> str:
    return f"""
WITH s AS (SELECT {key}, Churn FROM subscribers WHERE {key} IS NOT NULL AND Churn IS NOT NULL),
r AS (SELECT DISTINCT {key} FROM s), k AS (SELECT DISTINCT Churn FROM s),
c AS (SELECT {key}, Churn, count(*) AS n FROM s GROUP BY ALL)
SELECT r.{key}, k.Churn, coalesce(c.n, 0)::BIGINT AS n
FROM r CROSS JOIN k LEFT JOIN c ON c.{key} = r.{key} AND c.Churn = k.Churn"""


CONTINGENCY_CONTRACT_SQL = _contingency_sql("Contract")
CONTINGENCY_INTERNET_SQL = _contingency_sql("InternetService")

CHARGES_STATS_BY_CONTRACT_SQL = """
SELECT Contract, round_even(avg(MonthlyCharges), 2)::DOUBLE AS mean_charges,
       round_even(stddev_samp(MonthlyCharges), 2)::DOUBLE AS std_charges,
       count(MonthlyCharges)::BIGINT AS n_charges
FROM subscribers WHERE Contract IS NOT NULL GROUP BY Contract"""

CHARGES_BOXPLOT_BY_CONTRACT_SQL = """
WITH v AS (SELECT Contract, MonthlyCharges AS c FROM subscribers
           WHERE Contract IS NOT NULL AND MonthlyCharges IS NOT NULL),
q AS (SELECT Contract, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS median,
             quantile_cont(c, 0.75) AS q3 FROM v GROUP BY Contract),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.Contract, f.q1::DOUBLE AS q1, f.median::DOUBLE AS median, f.q3::DOUBLE AS q3,
       min(c) FILTER (WHERE c >= lo AND c <= hi)::DOUBLE AS whisker_low,
       max(c) FILTER (WHERE c >= lo AND c <= hi)::DOUBLE AS whisker_high,
       count(*) FILTER (WHERE c < lo OR c > hi)::BIGINT AS n_outliers
FROM f JOIN v USING (Contract) GROUP BY f.Contract, f.q1, f.median, f.q3"""

SEGMENT_RATE_RATIO_SQL = f"""
WITH r AS (SELECT
  100.0 * count(*) FILTER (WHERE Contract = 'Month-to-month' AND {_CHURNED_SQL})
        / nullif(count(*) FILTER (WHERE Contract = 'Month-to-month'), 0) AS m2m_rate,
  100.0 * count(*) FILTER (WHERE Contract = 'Two year' AND {_CHURNED_SQL})
        / nullif(count(*) FILTER (WHERE Contract = 'Two year'), 0) AS two_year_rate,
  100.0 * count(*) FILTER (WHERE tenure >= 0 AND tenure < 6 AND {_CHURNED_SQL})
        / nullif(count(*) FILTER (WHERE tenure >= 0 AND tenure < 6), 0) AS new_rate,
  100.0 * count(*) FILTER (WHERE tenure > 48 AND tenure <= 72 AND {_CHURNED_SQL})
        / nullif(count(*) FILTER (WHERE tenure > 48 AND tenure <= 72), 0) AS long_rate
  FROM subscribers)
SELECT m2m_rate::DOUBLE AS m2m_rate, two_year_rate::DOUBLE AS two_year_rate,
       (m2m_rate / nullif(two_year_rate, 0))::DOUBLE AS contract_ratio,
       new_rate::DOUBLE AS new_rate, long_rate::DOUBLE AS long_rate,
       (new_rate / nullif(long_rate, 0))::DOUBLE AS tenure_ratio FROM r"""

SEGMENT_COMPOUND_SQL = f"""
SELECT coalesce(InternetService = 'Fiber optic', false) AS fiber,
       coalesce(PaymentMethod = 'Electronic check', false) AS echeck,
       coalesce(tenure < 6, false) AS short_tenure,
       count(*)::BIGINT AS total, sum(({_CHURNED_SQL})::INT)::BIGINT AS churned,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers GROUP BY ALL"""

CHURN_RATE_BY_EXTRACT_WEEK_SQL = f"""
SELECT date_trunc('week', extracted_at) AS week, count(*)::BIGINT AS total,
       sum(({_CHURNED_SQL})::INT)::BIGINT AS churned,
       round(100.0 * sum(({_CHURNED_SQL})::INT) / count(*), 2)::DOUBLE AS churn_rate_pct
FROM subscribers GROUP BY 1"""

def _class_distribution_sql() -> str:
    from retainly.operators.clean import CLEAN_DEDUP_SQL
    return CLASS_DISTRIBUTION_SQL_TEMPLATE.replace("{dedup}", CLEAN_DEDUP_SQL)


CLASS_DISTRIBUTION_SQL_TEMPLATE = """
WITH c AS ({dedup}),
b AS (SELECT coalesce(Churn = 'Yes', false)::INT AS churn, count(*)::BIGINT AS n FROM c GROUP BY 1)
SELECT 'before' AS stage, churn, n FROM b
UNION ALL SELECT 'after', churn, (SELECT max(n) FROM b) FROM b"""


CLASS_DISTRIBUTION_SQL = _class_distribution_sql()
