"""Profiling operators: column profiles, value distributions, fill rates,
cleaning impact and repeatable anomaly samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _distinct_token(f: T.StructField) -> Column:
    """Text that is equal exactly when two values are equal (numbers by value)."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.FloatType | T.DoubleType):
        c = c + F.lit(0.0)  # -0.0 and 0.0 are one value
    return c.cast("string")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values, min, max (as text) and mean per column of several tables.

    Two kinds of pass: one plain aggregate per table (counts, min, max, mean)
    and one exact distinct count over all tables unpivoted together to
    (table, column, value) triples, which dedups map-side before its single
    shuffle.  The small results are combined by column without a join.
    """
    plains, pairs = [], []
    names = []
    for t_idx, (table_name, df) in enumerate(tables.items()):
        fields = df.schema.fields
        names.append([f.name for f in fields])
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            aggs += [
                F.count(c).alias(f"_nn{i}"),
                F.min(c).cast("string").alias(f"_min{i}"),
                F.max(c).cast("string").alias(f"_max{i}"),
                (F.avg(c) if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias(f"_avg{i}"),
            ]
        rows = F.array(*[F.struct(
            F.lit(i).alias("idx"), F.col(f"_nn{i}").alias("nn"), F.col(f"_min{i}").alias("mn"),
            F.col(f"_max{i}").alias("mx"), F.col(f"_avg{i}").cast("double").alias("avg"))
            for i, f in enumerate(fields)])
        plains.append(df.agg(*aggs).select(F.col("_rows"), F.explode(rows).alias("r")).select(
            F.lit(t_idx).alias("tbl"), F.col("r.idx").alias("idx"), F.col("_rows").cast("long").alias("rows"),
            F.col("r.nn").alias("nn"), F.col("r.mn").alias("mn"), F.col("r.mx").alias("mx"),
            F.col("r.avg").alias("avg")))
        tokens = F.array(*[F.struct(F.lit(i).alias("idx"), _distinct_token(f).alias("v"))
                           for i, f in enumerate(fields)])
        pairs.append(df.select(F.explode(tokens).alias("p")).select(F.lit(t_idx).alias("tbl"), "p.*"))
    plain = plains[0]
    for p in plains[1:]:
        plain = plain.unionByName(p)
    unpivoted = pairs[0]
    for p in pairs[1:]:
        unpivoted = unpivoted.unionByName(p)
    distinct = (unpivoted.where(F.col("v").isNotNull()).distinct()
                .groupBy("tbl", "idx").agg(F.count(F.lit(1)).alias("d")))
    both = plain.unionByName(distinct, allowMissingColumns=True).groupBy("tbl", "idx").agg(
        F.max("rows").alias("rows"), F.max("nn").alias("nn"), F.max("mn").alias("mn"), F.max("mx").alias("mx"),
        F.max("avg").alias("avg"), F.coalesce(F.max("d"), F.lit(0)).alias("d"))
    table_names = F.array(*[F.lit(t) for t in tables])
    column_names = F.array(*[F.array(*[F.lit(n) for n in cols]) for cols in names])
    return both.select(
        F.element_at(table_names, F.col("tbl") + 1).alias("table_name"),
        F.element_at(F.element_at(column_names, F.col("tbl") + 1), F.col("idx") + 1).alias("column_name"),
        F.col("rows").cast("long").alias("row_count"), (F.col("rows") - F.col("nn")).cast("long").alias("null_count"),
        F.col("d").cast("long").alias("distinct_count"), F.col("mn").alias("min_value"),
        F.col("mx").alias("max_value"), F.col("avg").alias("mean_value"))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Column profile of one table (see ``profile_tables``)."""
    return profile_tables({table_name: df})


def approx_distinct_profile(df: DataFrame, table_name: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct-value estimates per column from mergeable sketches.

    Each column's exact-equality token (see ``profile_columns``) feeds a
    DataSketches HLL sketch with 2^``lg_config_k`` buckets (relative standard
    error about 1.04 / sqrt(2^k), 0.8% at k = 14); sketches combine map-side, so
    the cost is one pass whatever the data's size or skew.
    """
    fields = df.schema.fields
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(_distinct_token(f), lg_config_k)).alias(f"_a{i}")
            for i, f in enumerate(fields)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_a{i}").cast("double").alias("v"))
                     for i, f in enumerate(fields)])
    return df.agg(*aggs).select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), F.col("r.column_name").alias("column_name"),
        F.coalesce(F.col("r.v"), F.lit(0.0)).alias("approx_distinct"))


def value_distribution(df: DataFrame, col: str, count_name: str = "count", share_name: str = "share") -> DataFrame:
    """Count and share of each value (NULL is a value of its own).

    The table's row count is one scalar aggregate, so no window has to gather
    the value counts into a single partition.
    """
    total = df.count()
    agg = df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    return agg.select(col, count_name, (F.col(count_name) / F.lit(total)).alias(share_name))


def completeness_by_group(df: DataFrame, group: str, cols: dict[str, str], count_name: str = "rows") -> DataFrame:
    """Fill rate (non-NULL share) of each column per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias(count_name),
        *[(F.count(c) / F.count(F.lit(1))).alias(name) for name, c in cols.items()])


def cleaning_impact(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Per repaired column: rows, changed values, values set to NULL and values filled."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (orig, fixed) in enumerate(pairs.values()):
        o, f = F.col(orig), F.col(fixed)
        aggs += [F.count_if(~o.eqNullSafe(f)).alias(f"_c{i}"),
                 F.count_if(o.isNotNull() & f.isNull()).alias(f"_n{i}"),
                 F.count_if(o.isNull() & f.isNotNull()).alias(f"_f{i}")]
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_c{i}").alias("changed"),
                              F.col(f"_n{i}").alias("set_to_null"), F.col(f"_f{i}").alias("filled"))
                     for i, name in enumerate(pairs)])
    return df.agg(*aggs).select("_rows", F.explode(rows).alias("r")).select(
        F.col("r.column_name").alias("column_name"), F.col("_rows").cast("long").alias("rows"),
        F.col("r.changed").cast("long").alias("changed"), F.col("r.set_to_null").cast("long").alias("set_to_null"),
        F.col("r.filled").cast("long").alias("filled"))


def sample_keys(flagged: DataFrame, rule_col: str, key_col: str, n: int = 5) -> DataFrame:
    """Up to ``n`` distinct keys per rule, chosen by a hash of the key alone.

    The choice depends only on the flagged keys, so reruns give the same sample
    and unflagged rows never change it.  The per-rule limit is applied before
    the shuffle (window group limit), so a rule with many flags costs little.
    """
    keys = flagged.select(rule_col, key_col).distinct()
    w = Window.partitionBy(rule_col).orderBy(F.md5(F.col(key_col)), F.col(key_col))
    return keys.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def zscore_outliers(values: DataFrame, value: str, k: float = 3.0, name: str = "z_score") -> DataFrame:
    """Rows whose value lies more than ``k`` sample standard deviations from the mean.

    The mean and deviation are two scalars from one aggregate; none when fewer
    than two values or zero deviation.
    """
    stats = values.agg(F.avg(value).alias("m"), F.stddev_samp(value).alias("s"), F.count(value).alias("n")).first()
    if stats is None or stats["n"] is None or stats["n"] < 2 or not stats["s"]:
        return values.select("*", F.lit(None).cast("double").alias(name)).where(F.lit(False))
    z = (F.col(value) - F.lit(stats["m"])) / F.lit(stats["s"])
    return values.select("*", z.alias(name)).where(F.abs(F.col(name)) > k)


def iqr_fences(df: DataFrame, group: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Exact quartile fences per group: q1 - k IQR and q3 + k IQR."""
    from .stats import group_quantiles
    q = group_quantiles(df, group, value, {"_q1": 0.25, "_q3": 0.75})
    iqr = F.col("_q3") - F.col("_q1")
    return q.select(*group, (F.col("_q1") - k * iqr).alias("lower_fence"), (F.col("_q3") + k * iqr).alias("upper_fence"))


def flag_columns(df: DataFrame, flags: Sequence[str]) -> Column:
    """True when any 0/1 flag is 0."""
    cond = None
    for f in flags:
        c = F.col(f) == 0
        cond = c if cond is None else cond | c
    return cond
