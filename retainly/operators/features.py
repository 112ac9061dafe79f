"""Feature preparation: label codes, standard scaling and a stratified split.

The churn models see 19 features: the 15 text attributes coded 0-based in
code point order of their distinct values (null coded as the text 'None'),
and SeniorCitizen, tenure, MonthlyCharges and TotalCharges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainly.functions.columns import FEATURES, TEXT_ATTRIBUTES
from retainly.functions.distributed import global_row_number
from retainly.session import stored

NULL_LABEL = "None"
# Code of a value that the given codes don't know.
UNSEEN = -1
ID_COLUMNS = ("customerID", "extracted_at")


def label_codes(df: DataFrame, columns: Sequence[str] = TEXT_ATTRIBUTES) -> DataFrame:
    """(column_name, value, code): 0-based rank of each distinct value per column.

    Values sort by code point (Spark compares strings as UTF-8 bytes), so
    case and spaces matter. Nulls are coded as the text 'None'. All values are
    numbered together by range partitions, so no task orders a whole column.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(NULL_LABEL)).alias("value"))
        for c in columns])).alias("kv")).select("kv.*").distinct()
    numbered = global_row_number(stacked, [F.col("column_name"), F.col("value")], "_place")
    starts = numbered.groupBy("column_name").agg(F.min("_place").alias("_start"))  # one row per column
    return numbered.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("_place") - F.col("_start")).cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame,
                columns: Sequence[str] = TEXT_ATTRIBUTES) -> DataFrame:
    """Replace each text column by its code, and values without one by ``UNSEEN``.

    Each column is joined to its own part of the code table; adaptive execution
    broadcasts the small parts and splits a hot value in the others.
    """
    out = df
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("code").alias("_code"))
        out = (out.join(table, F.coalesce(F.col(c), F.lit(NULL_LABEL)) == F.col("_value"), "left")
               .withColumn(c, F.coalesce("_code", F.lit(UNSEEN))).drop("_value", "_code"))
    return out


def encode_labels(clean: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Clean table -> ids, 15 coded text attributes, 4 numeric attributes, churn."""
    # Stored, because each column is joined to it.
    codes = codes if codes is not None else stored(label_codes(clean), "label-codes")
    coded = apply_codes(clean, codes)
    return coded.select(*ID_COLUMNS, *[F.col(c).cast("int").alias(c) for c in TEXT_ATTRIBUTES],
                        *[F.col(c).cast("double").alias(c) for c in FEATURES[15:]],
                        F.col("Churn").cast("int").alias("churn"))


def model_features(rows: DataFrame, codes: DataFrame, keep: Sequence[str | Column],
                   features: Sequence[str] = FEATURES) -> DataFrame:
    """``keep`` and the unscaled ``features`` of rows without missing numbers, as doubles."""
    return apply_codes(rows, codes).select(
        *keep, *[F.col(c).cast("double").alias(c) for c in features])


def scaler_stats(encoded: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row: mean and population standard deviation of every feature."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"mean__{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"sd__{c}")]
    return encoded.agg(*aggs)


def apply_scaler(encoded: DataFrame, stats: DataFrame,
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """(x - mean) / sd per feature; a feature with sd 0 becomes 0."""
    joined = encoded.crossJoin(F.broadcast(stats))
    scaled = []
    for c in features:
        sd = F.col(f"sd__{c}")
        z = F.when(sd > 0, (F.col(c).cast("double") - F.col(f"mean__{c}")) / sd).otherwise(0.0)
        scaled.append(z.alias(c))
    keep = [c for c in encoded.columns if c not in features]
    return joined.select(*[F.col(c) for c in keep if c in ID_COLUMNS], *scaled,
                         *[F.col(c) for c in keep if c not in ID_COLUMNS])


def standard_scale(encoded: DataFrame) -> DataFrame:
    encoded = stored(encoded, "encoded")
    return apply_scaler(encoded, scaler_stats(encoded))


def stratified_split(df: DataFrame, label: str = "churn", test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test'): a reproducible stratified split.

    Rows are ordered within their class by a seeded hash of the row id; the
    first q_c of each class go to test. The quotas q_c are the floors of
    share * class size, topped up by largest remainder so that the test set
    has exactly ceil(share * n) rows. Ordering uses the distributed row
    numbering, so no class is funnelled through a single task.
    """
    share = F.lit(str(test_share)).cast("decimal(20,10)")
    keyed = df.withColumn("_h", F.xxhash64(*ID_COLUMNS, F.lit(seed)))
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy()
    quotas = (sizes.withColumn("_exact", share * F.col("_c"))
              .withColumn("_floor", F.floor("_exact").cast("long"))
              .withColumn("_frac", F.col("_exact") - F.col("_floor"))
              .withColumn("_target", F.ceil(share * F.sum("_c").over(w_all)).cast("long"))
              .withColumn("_extra", F.col("_target") - F.sum("_floor").over(w_all))
              .withColumn("_order", F.row_number().over(
                  Window.orderBy(F.desc("_frac"), F.col(label))))
              .withColumn("_quota", F.col("_floor")
                          + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0))
              .withColumn("_before", F.coalesce(F.sum("_c").over(
                  Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    numbered = global_row_number(keyed, [F.col(label), F.col("_h"), *[F.col(c) for c in ID_COLUMNS]],
                                 "_rn")
    # One row per class: the quota frame is as small as the label domain.
    tagged = numbered.join(F.broadcast(quotas.select(label, "_quota", "_before")), label)
    split = F.when(F.col("_rn") - F.col("_before") <= F.col("_quota"), "test").otherwise("train")
    return tagged.withColumn("split", split).drop("_h", "_rn", "_quota", "_before")


def deal(df: DataFrame, parts: int, label: str = "churn", seed: int = 42) -> DataFrame:
    """Add ``part``, 0 to ``parts`` - 1, with each class spread evenly to within one row."""
    order = [F.col(label), F.xxhash64(*ID_COLUMNS, F.lit(seed)), *[F.col(c) for c in ID_COLUMNS]]
    return (global_row_number(df, order, "_place")
            .withColumn("part", F.pmod("_place", F.lit(parts)).cast("int")).drop("_place"))


def split_stratified(clean: DataFrame, seed: int = 42) -> DataFrame:
    """Clean table -> (customerID, extracted_at, churn, split)."""
    src = clean.select(*ID_COLUMNS, F.col("Churn").cast("int").alias("churn"))
    return stratified_split(src, seed=seed).select(*ID_COLUMNS, "churn", "split")


# Check SQL (DuckDB dialect): label codes over the clean table.
def _encode_labels_sql() -> str:
    from retainly.operators.clean import CLEAN_CUSTOMERS_SQL
    ctes = [f"clean AS ({CLEAN_CUSTOMERS_SQL})"]
    joins, cols = [], []
    for i, c in enumerate(TEXT_ATTRIBUTES):
        ctes.append(f"k{i} AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INT AS code "
                    f"FROM (SELECT DISTINCT coalesce({c}, 'None') AS v FROM clean))")
        joins.append(f"JOIN k{i} ON k{i}.v = coalesce(t.{c}, 'None')")
        cols.append(f"k{i}.code AS {c}")
    return (f"WITH {', '.join(ctes)}\nSELECT t.customerID, t.extracted_at, {', '.join(cols)}, "
            "t.SeniorCitizen, t.tenure, t.MonthlyCharges, t.TotalCharges, t.Churn AS churn\n"
            f"FROM clean t {' '.join(joins)}")


ENCODE_LABELS_SQL = _encode_labels_sql()


def _standard_scale_sql() -> str:
    feats = list(TEXT_ATTRIBUTES) + ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in feats)
    cols = ", ".join(f"(CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0 END)::DOUBLE AS {c}"
                     for c in feats)
    return (f"WITH e AS ({ENCODE_LABELS_SQL}), st AS (SELECT {stats} FROM e)\n"
            f"SELECT customerID, extracted_at, {cols}, churn FROM e, st")


STANDARD_SCALE_SQL = _standard_scale_sql()
