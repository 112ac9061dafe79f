"""How far the attributes of each weekly extract have moved from all earlier weeks.

One pass over the extracts counts how often each value occurs in each week; all
distances follow from these counts, so earlier weeks are never read again.

Text attributes: half the summed difference of the values' shares. A value that
a week lacks adds its earlier share; as all earlier shares add up to 1, only the
values of the week itself are looked at, each with its running count.

Numbers: the largest difference of the two cumulative shares, which lies at a
value of the week or just below one. That needs the earlier rows up to a value,
in weeks and in values. Each count is therefore entered in blocks of 1, 2, 4, ..
weeks, each with running totals by value, and the weeks before any week are made
up of a few whole blocks. The work grows with the counts times the logarithm of
the number of weeks.

All counts are compared as whole numbers, so equal distributions are exactly 0 apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.functions.columns import TEXT_ATTRIBUTES, present, utc_floor
from retainly.functions.distributed import running_totals
from retainly.session import stored

TEXT = (*TEXT_ATTRIBUTES, "SeniorCitizen")
NUMBERS = ("tenure", "MonthlyCharges", "TotalCharges")


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(18,0)")


def value_counts(raw: DataFrame) -> DataFrame:
    """Rows (n) by number of the week (``at``), week, feature and value (``text`` or ``number``);
    repeated deliveries count once."""
    nothing = F.lit(None)
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"),
                      nothing.cast("double").alias("number")) for c in TEXT]
    cells += [F.struct(F.lit(c).alias("feature"), nothing.cast("string").alias("text"),
                       F.when(present(c), F.col(c)).alias("number")) for c in NUMBERS]
    rows = raw.select("customerID", "extracted_at", *TEXT, *NUMBERS).distinct()
    stacked = rows.select(utc_floor("extracted_at", "week").alias("week"),
                          F.explode(F.array(*cells)).alias("cell")).select("week", "cell.*")
    counts = stored(stacked.groupBy("week", "feature", "text", "number")
                    .agg(F.count(F.lit(1)).alias("n")), "value-counts")
    # One row per week.
    weeks = counts.select("week").distinct().withColumn(
        "at", (F.row_number().over(Window.orderBy("week")) - 1))
    return stored(counts.join(F.broadcast(weeks), "week"), "weekly-value-counts")


def _sizes(counts: DataFrame) -> DataFrame:
    """Rows of each week and feature, and those before (one row per week and feature)."""
    sizes = counts.groupBy("week", "at", "feature").agg(F.sum("n").alias("rows"))
    earlier = Window.partitionBy("feature").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))


def _text_distances(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("feature", "text").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    shares = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        F.broadcast(sizes.drop("week")), ["at", "feature"]).where("rows_before > 0")
    here, then = _whole("n") * _whole("rows_before"), _whole("before") * _whole("rows")
    both = F.first(_whole("rows") * _whole("rows_before"))
    return shares.groupBy("at", "feature").agg(
        ((both + F.sum(F.abs(here - then) - then)).cast("double") / (2 * both).cast("double"))
        .alias("distance"))


def _number_distances(counts: DataFrame, sizes: DataFrame, weeks: int) -> DataFrame:
    levels = F.explode(F.sequence(F.lit(0), F.lit(max(1, weeks).bit_length()))).alias("level")
    cells = counts.select("feature", "at", "number", "n", levels)
    entered = cells.select("feature", "level", F.expr("shiftright(at, level)").alias("block"), "number", "n")
    # The week itself is a block of one; each bit of its number names a block before it.
    own = cells.where("level = 0").withColumn("block", F.col("at")).withColumn("own", F.lit(True))
    past = (cells.where("shiftright(at, level) % 2 = 1")
            .withColumn("block", F.expr("shiftright(at, level) - 1")).withColumn("own", F.lit(False)))
    asked = own.unionByName(past).drop("n")
    key = ["feature", "level", "block", "number"]
    totals = entered.unionByName(asked.select(*key, F.lit(0).cast("long").alias("n"))).groupBy(*key).agg(
        F.sum("n").alias("n"))
    placed = stored(running_totals(totals, [F.col(c) for c in key], "n", "below"), "value-totals")
    starts = placed.groupBy(*key[:3]).agg(F.min("below").alias("start"))
    found = asked.join(placed, key).join(starts, key[:3])
    below = F.col("below") - F.col("start")

    def total(own: Column, count: Column) -> Column:
        return F.coalesce(F.sum(F.when(own, count)), F.lit(0))

    points = found.groupBy("feature", "at", "number").agg(*[
        total(side, count).alias(name) for side, count, name in (
            (F.col("own"), below, "under"), (F.col("own"), below + F.col("n"), "upto"),
            (~F.col("own"), below, "under_before"), (~F.col("own"), below + F.col("n"), "upto_before"))])
    gaps = [F.abs(_whole(x) * _whole("rows_before") - _whole(f"{x}_before") * _whole("rows"))
            for x in ("under", "upto")]
    whole = (_whole("rows") * _whole("rows_before")).cast("double")
    return points.join(F.broadcast(sizes.drop("week")), ["at", "feature"]).where("rows_before > 0").groupBy(
        "at", "feature").agg((F.max(F.greatest(*gaps)).cast("double") / F.first(whole)).alias("distance"))


def drift_by_extract_week(raw: DataFrame) -> DataFrame:
    """Distance (0 to 1) of each week, but the first, from all earlier weeks together, for each
    attribute: week, feature, distance. It is null where either side has no numbers."""
    counts = value_counts(raw)
    text, numbers = counts.where(F.col("feature").isin(*TEXT)), counts.where("number is not null")
    weeks = counts.select("week", "at").distinct()
    # At most a row per week and feature: small, and sent to the counts.
    distances = _text_distances(text, _sizes(text)).unionByName(
        _number_distances(numbers, _sizes(numbers), weeks.count()))
    every = weeks.where("at > 0").withColumn(
        "feature", F.explode(F.array(*[F.lit(c) for c in (*TEXT, *NUMBERS)])))
    return every.join(distances, ["at", "feature"], "left").select("week", "feature", "distance")


# Check SQL (DuckDB dialect): every week is compared with all earlier rows anew.
def _drift_sql() -> str:
    text = " UNION ALL ".join(f"SELECT week, '{c}' AS feature, {c} AS v FROM r" for c in TEXT)
    numbers = " UNION ALL ".join(
        f"SELECT week, '{c}' AS feature, {c} AS x FROM r WHERE NOT isnan({c})" for c in NUMBERS)
    return f"""
WITH r AS (SELECT DISTINCT ON (customerID, extracted_at) *, date_trunc('week', extracted_at) AS week
           FROM subscribers),
w AS (SELECT DISTINCT week FROM r QUALIFY week > min(week) OVER ()),
t AS ({text}), x AS ({numbers}),
tc AS (SELECT w.week, feature, v, count(*) FILTER (WHERE t.week = w.week) AS a,
              count(*) FILTER (WHERE t.week < w.week) AS b
       FROM w JOIN t ON t.week <= w.week GROUP BY ALL),
td AS (SELECT week, feature, sum(abs(a / na - b / nb)) / 2 AS distance
       FROM (SELECT *, sum(a) OVER g AS na, sum(b) OVER g AS nb FROM tc WINDOW g AS (PARTITION BY week, feature))
       GROUP BY ALL),
xc AS (SELECT w.week, feature, x, count(*) FILTER (WHERE x.week = w.week) AS a,
              count(*) FILTER (WHERE x.week < w.week) AS b
       FROM w JOIN x ON x.week <= w.week GROUP BY ALL),
xd AS (SELECT week, feature, CASE WHEN min(na) > 0 AND min(nb) > 0 THEN max(abs(ca / na - cb / nb)) END AS distance
       FROM (SELECT *, sum(a) OVER g AS na, sum(b) OVER g AS nb, sum(a) OVER o AS ca, sum(b) OVER o AS cb
             FROM xc WINDOW g AS (PARTITION BY week, feature), o AS (PARTITION BY week, feature ORDER BY x))
       GROUP BY week, feature),
f AS (SELECT unnest([{", ".join(f"'{c}'" for c in (*TEXT, *NUMBERS))}]) AS feature)
SELECT w.week, f.feature, d.distance::DOUBLE AS distance
FROM w CROSS JOIN f LEFT JOIN (SELECT * FROM td UNION ALL SELECT * FROM xd) d
  ON d.week = w.week AND d.feature = f.feature"""


DRIFT_BY_EXTRACT_WEEK_SQL = _drift_sql()
