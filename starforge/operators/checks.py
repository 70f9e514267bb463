"""Declarative data checks: each check yields its failing rows; a suite run tallies them.

Row-level checks (not_null, in_set, between, regex) of one table are evaluated
together: a single pass tags every row with the names of the checks it fails,
and the tagged rows are written once, partitioned by check name.  Set-level
checks (unique, relationships, row_count) each need their own aggregate or
anti-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KINDS = ("not_null", "in_set", "between", "regex", "accepted_values_row")


@dataclass(frozen=True)
class Check:
    """One declared check on a column of a model."""
    kind: str                     # not_null, unique, relationships, in_set, between, regex, row_count, accepted_values
    column: str | None = None
    args: dict = field(default_factory=dict)
    severity: str = "error"       # error or warn
    name: str | None = None

    @property
    def check_name(self) -> str:
        if self.name:
            return self.name
        return self.kind if self.column is None else f"{self.kind}_{self.column}"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Each row whose column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Each repeated non-NULL value (or value tuple), with its count."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = None
    for c in cols:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Each child row whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside the list, with its count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def in_set_fails(col: str, values: Sequence) -> Column:
    """Row fails when NULL or outside the set."""
    return ~F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def between_fails(col: str, lo, hi) -> Column:
    """Row fails outside the inclusive bounds; NULL passes."""
    return F.coalesce(~F.col(col).between(lo, hi), F.lit(False))


def regex_fails(col: str, pattern: str) -> Column:
    """Non-NULL row whose whole text does not match."""
    return F.coalesce(~F.col(col).rlike(pattern), F.lit(False))


def row_fail_condition(check: Check) -> Column:
    a = check.args
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "in_set":
        return in_set_fails(check.column, a["values"])
    if check.kind == "between":
        return between_fails(check.column, a["lo"], a["hi"])
    if check.kind == "regex":
        return regex_fails(check.column, a["pattern"])
    raise ValueError(f"{check.kind} is not a row-level check")


def check_row_count(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """One row (the table's size) when it lies outside the inclusive bounds."""
    return df.agg(F.count(F.lit(1)).alias("n_records")).where(~F.col("n_records").between(lo, hi))


def failures_for(check: Check, df: DataFrame, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The failing rows of one check."""
    a = check.args
    if check.kind in ROW_KINDS and check.kind != "accepted_values_row":
        return df.where(row_fail_condition(check))
    if check.kind == "unique":
        return check_unique(df, a.get("columns", check.column))
    if check.kind == "relationships":
        parent = (tables or {})[a["to"]]
        return check_relationships(df, check.column, parent, a["field"])
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.column, a["values"])
    if check.kind == "row_count":
        return check_row_count(df, a["lo"], a["hi"])
    raise ValueError(f"unknown check kind {check.kind!r}")


def run_checks(spark: SparkSession, model: str, df: DataFrame, checks: Sequence[Check],
               tables: dict[str, DataFrame] | None = None, store_path: str | None = None) -> DataFrame:
    """Run a suite on one model: one row per check with failures and status.

    With ``store_path`` the failing rows of every check become a table of their
    own, ``store_path/<model>/check_name=<check>``, in one job.  They replace
    those of earlier runs, and a check that passes leaves an empty table.
    Row-level checks tag each row once with the checks it fails; set-level
    checks contribute their failing rows (the model's columns, plus
    ``n_records`` for unique, accepted-values and row-count checks).
    """
    row_checks = [c for c in checks if c.kind in ("not_null", "in_set", "between", "regex")]
    set_checks = [c for c in checks if c not in row_checks]
    failures = []
    if row_checks:
        tags = F.filter(F.array(*[F.when(row_fail_condition(c), F.lit(c.check_name)) for c in row_checks]),
                        lambda x: x.isNotNull())
        failures.append(df.select("*", F.explode(tags).alias("check_name")))
    for c in set_checks:
        failures.append(failures_for(c, df, tables).withColumn("check_name", F.lit(c.check_name)))
    if store_path and failures:
        merged = failures[0]
        for f in failures[1:]:
            merged = merged.unionByName(f, allowMissingColumns=True)
        target = f"{store_path.rstrip('/')}/{model}"
        # Rebalanced, a check's rows fill few files however many tasks found them.
        (merged.hint("rebalance", "check_name").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("check_name").parquet(target))
        # One row per check.
        counts = dict(spark.read.schema(merged.schema).parquet(target).groupBy("check_name").count().collect())
        nothing = spark.range(0).select(*[
            F.lit(None).cast(f.dataType).alias(f.name) for f in merged.drop("check_name").schema])
        for c in checks:
            if c.check_name not in counts:
                nothing.write.mode("overwrite").parquet(f"{target}/check_name={c.check_name}")
        found = spark.createDataFrame([(k, n) for k, n in counts.items()], "check_name string, failures long")
    elif failures:
        found = None
        if row_checks:
            found = df.agg(*[F.count_if(row_fail_condition(c)).alias(c.check_name) for c in row_checks]).select(
                F.explode(F.array(*[F.struct(F.lit(c.check_name).alias("check_name"),
                                             F.col(f"`{c.check_name}`").alias("failures"))
                                    for c in row_checks])).alias("r")).select("r.*")
        for c in set_checks:
            n = failures_for(c, df, tables).agg(F.lit(c.check_name).alias("check_name"),
                                                F.count(F.lit(1)).alias("failures"))
            found = n if found is None else found.unionByName(n)
    else:
        found = None
    spec = spark.createDataFrame([(c.check_name, c.severity, i) for i, c in enumerate(checks)],
                                 "check_name string, severity string, _ord int")
    res = spec.join(found, "check_name", "left") if found is not None else spec.withColumn("failures", F.lit(0))
    failures_col = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return res.select(
        "check_name", failures_col.alias("failures"),
        F.when(failures_col == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
        "_ord").orderBy("_ord").drop("_ord")
