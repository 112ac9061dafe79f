"""Distributed building blocks for exact order statistics and global ordering.

Spark's plain ``percentile`` and un-partitioned windows both funnel every row
of a group through one task. The helpers here keep the heavy work spread:

* ``exact_percentiles`` first shrinks the data to a value histogram with a
  fully distributed hash aggregate (map-side combine), then finds the order
  statistics by the sizes of its value ranges and looks only into those that hold one.
* ``global_row_number`` numbers rows in a total order with a range shuffle,
  per-partition positions and a prefix sum over partition sizes, so no task
  ever holds more than one range partition.

The range-partitioned frame is checkpointed (written once to the shared
checkpoint folder) before positions and partition sizes are derived from it:
both must come from the same materialisation, because adaptive execution
may coalesce the partitions of two separate evaluations differently. The
checkpoint also cuts the lineage, so a lost executor re-reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    from retainly.session import work_dir
    work_dir(df.sparkSession)


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      keys: Sequence[str] = (), names: Sequence[str] | None = None
                      ) -> DataFrame:
    """Exact percentiles of ``value`` per ``keys`` with linear interpolation.

    The position of percentile p is p * (n - 1) over the sorted non-null
    values (zero-based), interpolating between neighbours; with p = 0.5 and an
    even count that is the mean of the two middle values. Nulls are ignored;
    a group without values yields nulls. Returns ``keys`` plus one column per
    probability (named by ``names``) and ``n`` (the count of values).

    The rows are first reduced to a histogram (value, frequency) per group,
    cut into ranges of values. The sizes of the ranges tell which of them hold
    the two values around a percentile, and only those are looked into.
    """
    names, keys = list(names or [f"p{int(round(p * 100))}" for p in probs]), list(keys)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_freq")))
    _ensure_checkpoint_dir(df)
    # Checkpointed before it is dealt out, because finding the ranges reads it once more.
    ranged = (hist.checkpoint(eager=True).repartitionByRange(*keys, value)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    return _percentiles_of_ranges(ranged, value, probs, keys, names)


def _percentiles_of_ranges(ranged: DataFrame, value: str, probs: Sequence[float],
                           keys: list[str], names: list[str]) -> DataFrame:
    """Exact interpolated percentiles from a (keys, value, _freq) histogram whose ranges of
    (keys, value) are numbered by ``_pid``.

    Each percentile needs the values at ranks floor(p (n - 1)) and ceil(p (n - 1)) of its group.
    """
    group = Window.partitionBy(*keys)
    # One row per range, and one more for each further group in it.
    sizes = ranged.groupBy(*keys, "_pid").agg(F.sum("_freq").alias("_size"))
    sizes = sizes.withColumn("n", F.sum("_size").over(group)).withColumn("_before", F.coalesce(
        F.sum("_size").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    position = F.col("_p") * (F.col("n") - 1)
    wanted = sizes.withColumn("_i", F.explode(F.array(*[F.lit(i) for i in range(len(probs))]))).withColumn(
        "_p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)).withColumn(
        "_rank", F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))))
    wanted = wanted.where((F.col("_rank") >= F.col("_before"))
                          & (F.col("_rank") < F.col("_before") + F.col("_size")))
    inside = Window.partitionBy(*keys, "_pid").orderBy(value)
    upto = ranged.join(wanted.select(*keys, "_pid").distinct(), [*keys, "_pid"], "left_semi").withColumn(
        "_upto", F.sum("_freq").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.col("_rank") - F.col("_before")
    found = upto.join(wanted, [*keys, "_pid"]).where(
        (place < F.col("_upto")) & (place >= F.col("_upto") - F.col("_freq")))
    low, high = F.min(value), F.max(value)
    between = found.groupBy(*keys, "_i").agg(
        (low + F.first(position - F.floor(position)) * (high - low)).alias("_q"))
    wide = between.groupBy(*keys).pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    counts = sizes.groupBy(*keys).agg(F.sum("_size").alias("n"))
    out = counts.join(wide, keys, "left") if keys else counts.crossJoin(wide)
    return out.select(*keys, *[F.col(str(i)).alias(name) for i, name in enumerate(names)], "n")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column (null when it has no values).

    All columns go through a single histogram aggregate after an unpivot, so
    the table is scanned once.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_kv")).select("_kv.*")
    med = exact_percentiles(stacked, "value", [0.5], keys=["column_name"], names=["median"])
    row = med.groupBy().pivot("column_name", list(columns)).agg(F.first("median"))
    return row


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Attach a 1-based row number following ``order`` across the whole frame.

    Rows are range-partitioned on the sort keys and sorted inside each
    partition; ``monotonically_increasing_id`` then encodes (partition, position).
    The sizes of the partitions (one row per partition, so their count is
    bounded by the shuffle partition setting) are prefix-summed and joined
    back by broadcast. Rows equal in every sort key are numbered in input
    order.
    """
    _ensure_checkpoint_dir(df)
    # The input position breaks ties, so rows equal in every sort key (say,
    # a third of the table being copies of one row) still spread over many
    # range partitions instead of landing in one.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("_tie")]
    ranged = (keyed.repartitionByRange(*([partitions] if partitions else []), *full_order)
              .sortWithinPartitions(*full_order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .drop("_tie")).checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("long")
    ).drop("_mid", "_pid", "_pos", "_offset")


def running_totals(df: DataFrame, order: Sequence[Column], value: str, name: str,
                   partitions: int | None = None) -> DataFrame:
    """Attach the sum of ``value`` over all rows strictly before each row in ``order``.

    Same scheme as ``global_row_number``: range partitions, a window per
    partition (rows of one range partition only), and a broadcast prefix sum
    of partition totals. Rows must be distinct in the order keys.
    """
    _ensure_checkpoint_dir(df)
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *order)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum(value).over(
            Window.partitionBy("_pid").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = ranged.groupBy("_pid").agg(F.sum(value).alias("_part"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_part").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")
