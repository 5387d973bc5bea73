"""Table paging, search and distribution summaries.

Rows at given places of an order are found without ranking the whole table in
one task: the rows are dealt to ranges of the order, the ranges are counted, and
only those that hold a wanted place are numbered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.operators.checks import materialize_table


def _order(column: str, descending: bool) -> Column:
    return F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)


def rows_at(df: DataFrame, keys: list[Column], spans: list[tuple[int, int]]) -> DataFrame:
    """Rows of ``df`` at the places of ``spans`` (first, last; from 1) when sorted by ``keys``, with their ``position``.

    ``keys`` should leave no long runs of ties, as equal rows are in one range.
    """
    ranged = materialize_table(
        df.repartitionByRange(*keys).select(F.struct("*").alias("row"), F.spark_partition_id().alias("range")), "ranges")
    sizes = ranged.groupBy("range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.exists(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in spans]),
                      lambda s: (F.col("before") < s["b"]) & (F.col("before") + F.col("count") >= s["a"]))
    # One row for each range, of which there are as many as shuffle partitions.
    held = sizes.withColumn("before", before).filter(wanted).select("range", "before")
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*keys))
    rows = ranged.join(F.broadcast(held), "range").select("range", "before", "row.*").withColumn("position", place)
    return rows.filter(F.greatest(*[F.col("position").between(a, b) for a, b in spans], F.lit(False))).select("position", *df.columns)


def table_page(df: DataFrame, order_column: str, descending: bool, start: int, length: int,
               tiebreak: str) -> DataFrame:
    """Rows ``start + 1`` .. ``start + length`` of ``df`` sorted on ``order_column``.

    NULLs sort last; ties go by ``tiebreak`` ascending. Adds ``position``,
    the 1-based place in the full order, as the first column. A deep page
    costs no more than the first one.
    """
    keys = [_order(order_column, descending), F.asc_nulls_last(tiebreak)]
    return rows_at(df, keys, [(start + 1, start + length)]).withColumn("position", F.col("position").cast("int"))


def smart_search(df: DataFrame, term: str, columns: list[str], regex: bool = False) -> DataFrame:
    """Rows where every word of ``term`` occurs in some searched column, ignoring case.

    Words are split at white space and may match in any order. With
    ``regex`` each word is a regular expression instead of a substring.
    """
    words = [w for w in re.split(r"\s+", term.strip()) if w]
    if not words:
        return df
    cond = None
    for word in words:
        if regex:
            hit = [F.coalesce(F.col(c).rlike(f"(?i){word}"), F.lit(False)) for c in columns]
        else:
            hit = [F.coalesce(F.lower(F.col(c)).contains(word.lower()), F.lit(False)) for c in columns]
        any_col = hit[0]
        for h in hit[1:]:
            any_col = any_col | h
        cond = any_col if cond is None else cond & any_col
    return df.filter(cond)


def latency_stats(df: DataFrame, keys: list[str], value: str,
                  quantiles: tuple[float, ...] = (0.5, 0.95)) -> DataFrame:
    """Count, mean, exact interpolated quantiles and maximum of ``value`` per ``keys``.

    Quantiles interpolate linearly at rank 1 + p(n - 1). Spark's exact
    percentile keeps a count per distinct value, so memory follows the number
    of distinct values, not the number of rows.
    """
    names = [f"p{int(round(q * 100))}_ms" for q in quantiles]
    pct = F.percentile(F.col(value), list(quantiles))
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean_ms"), pct.alias("_q"),
        F.max(value).alias("max_ms"))
    return agg.select(*keys, "n", "mean_ms", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                      "max_ms")


def metric_profile(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Per metric: n_values, n_missing, min, q1, median, mean, q3, max over non-null values.

    Quartiles are exact and interpolate linearly at rank 1 + p(n - 1). Their
    neighbours are looked up by place, so no task holds all distinct values.
    """
    stacked = materialize_table(df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics
    ])).alias("s")).select("s.*"), "metric_values")
    agg = stacked.groupBy("metric").agg(
        F.count("v").alias("n_values"), F.sum(F.col("v").isNull().cast("long")).alias("n_missing"),
        F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max"))
    counts = {r["metric"]: r["n_values"] for r in agg.select("metric", "n_values").collect()}
    ranks, before = [], 0
    for metric in sorted(counts):
        for name, quarter in (("q1", 1), ("median", 2), ("q3", 3)) if counts[metric] else ():
            whole, rest = divmod(quarter * (counts[metric] - 1), 4)
            ranks.append((metric, name, before + 1 + whole, 1 - rest / 4))
            if rest:
                ranks.append((metric, name, before + 2 + whole, rest / 4))
        before += counts[metric]
    weights = df.sparkSession.createDataFrame(ranks, "metric string, name string, position long, weight double")
    found = rows_at(stacked.filter("v IS NOT NULL"), [F.asc("metric"), F.asc("v")], [(p, p) for _, _, p, _ in ranks] or [(0, 0)])
    quartiles = (found.select("position", "v").join(weights, "position").groupBy("metric").pivot("name", ["q1", "median", "q3"])
                 .agg(F.sum(F.col("v") * F.col("weight"))))
    return agg.join(quartiles, "metric", "left").select("metric", "n_values", "n_missing", "min", "q1", "median", "mean", "q3", "max")
