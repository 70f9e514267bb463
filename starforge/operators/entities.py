"""Entity operators: master-record selection, group sizes and duplicate summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ascending_key(df: DataFrame, name: str, direction: str) -> list[Column]:
    """Fields whose ascending order equals ``direction`` on ``name``, NULLs last."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if direction == "asc":
        return [c.isNull(), c]
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        neg = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        neg = -F.unix_date(c)
    elif isinstance(dtype, T.NumericType):
        neg = -c
    else:
        raise TypeError(f"descending order on {name} ({dtype}) needs a numeric or time column")
    return [c.isNull(), neg]


def select_master(df: DataFrame, entity: str, priority: Sequence[tuple[str, str]], id_col: str,
                  flag_name: str = "is_master", count_name: str | None = "duplicate_count") -> DataFrame:
    """Flag one master row per entity and keep every row.

    ``priority`` lists (column, 'asc'|'desc') with NULLs last; it should end in a
    unique id so the choice is deterministic.  The master is found with a
    ``min(struct)`` aggregate, which combines map-side, so an entity holding a
    large share of all rows is never sorted in one task; the result is joined
    back on the entity (NULL entities form one group), where adaptive skew-join
    splitting spreads a hot entity.
    """
    fields = []
    for i, (name, direction) in enumerate(priority):
        for j, f in enumerate(_ascending_key(df, name, direction)):
            fields.append(f.alias(f"k{i}_{j}"))
    best = df.groupBy(entity).agg(
        F.min(F.struct(*fields, F.col(id_col).alias("_id"))).getField("_id").alias("_master_id"),
        F.count(F.lit(1)).alias("_group_rows"))
    best = best.withColumnRenamed(entity, "_entity")
    joined = df.join(best, df[entity].eqNullSafe(best["_entity"]), "left")
    cols = [df[c] for c in df.columns]
    cols.append((F.col(id_col) == F.col("_master_id")).alias(flag_name))
    if count_name:
        cols.append(F.col("_group_rows").cast("long").alias(count_name))
    return joined.select(*cols)


def group_size(df: DataFrame, keys: Sequence[str], name: str = "group_size") -> DataFrame:
    """Put each group's row count on its rows (NULL keys form one group).

    Aggregate-then-join instead of a window, so hot groups combine map-side.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = sizes.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    cond = [df[k].eqNullSafe(renamed[f"_g_{k}"]) for k in keys]
    return df.join(renamed, cond, "left").select(*[df[c] for c in df.columns], F.col(name).cast("long"))


def duplicate_summary(df: DataFrame, entity: str) -> DataFrame:
    """One row: records, persons (each NULL-entity row its own), surplus records,
    duplicate groups and records inside duplicate groups."""
    per = df.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    is_null = F.col(entity).isNull()
    return per.agg(
        F.sum("_n").cast("long").alias("records"),
        F.sum(F.when(is_null, F.col("_n")).otherwise(F.lit(1))).cast("long").alias("persons"),
        F.sum(F.when(is_null, F.lit(0)).otherwise(F.col("_n") - 1)).cast("long").alias("surplus_records"),
        F.count(F.when(~is_null & (F.col("_n") >= 2), F.lit(1))).cast("long").alias("duplicate_groups"),
        F.sum(F.when(~is_null & (F.col("_n") >= 2), F.col("_n")).otherwise(F.lit(0))).cast("long")
        .alias("records_in_duplicate_groups"),
    ).select("records", "persons", "surplus_records", "duplicate_groups", "records_in_duplicate_groups")
