"""Geographic operators: point consolidation, imputation and coordinate repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.flags import flag, in_box
from ..session import stored
from .stats import group_quantiles

BRAZIL_LAT = (-35.0, 5.0)
BRAZIL_LNG = (-75.0, -30.0)
LARGE_GROUP = 100_000


def consolidate_points(points: DataFrame, groups: Sequence[str], lat: str, lng: str, label: str,
                       lat_name: str = "consolidated_lat", lng_name: str = "consolidated_lng",
                       count_name: str = "original_coordinate_count",
                       label_name: str | None = None, large_group: int = LARGE_GROUP) -> DataFrame:
    """One median point per group.

    The exact median of ``lat`` and of ``lng`` (taken separately, repeated points
    counting), the group's row count, and ``label`` of a row at the smallest
    (lat, lng).

    Groups of up to ``large_group`` rows are gathered, each in one task, so that
    their points are shuffled once.  Larger ones are ranked over many tasks.
    """
    label_name = label_name or label
    first = F.min(F.struct(lat, lng, F.col(label).alias("_v"))).getField("_v").alias(label_name)
    count = F.count(F.lit(1)).cast("long").alias(count_name)
    columns = [*groups, label_name, lat_name, lng_name, count_name]
    own = {g: f"_own_{k}" for k, g in enumerate(groups)}
    same_group = [F.col(g).eqNullSafe(F.col(n)) for g, n in own.items()]
    # At most one row per ``large_group`` points.
    large = stored(points.groupBy(*groups).agg(F.count("*").alias("_n")).where(F.col("_n") > large_group)
                   .select(*groups).withColumnsRenamed(own), "large_groups")
    any_large = not large.isEmpty()
    small = points.join(F.broadcast(large), same_group, "left_anti") if any_large else points
    out = small.repartition(*groups).groupBy(*groups).agg(
        first, count, F.median(lat).alias(lat_name), F.median(lng).alias(lng_name)).select(*columns)
    if not any_large:
        return out
    rest = points.join(F.broadcast(large), same_group, "left_semi")
    ranked = rest.groupBy(*groups).agg(first, count)
    for column, name in ((lat, lat_name), (lng, lng_name)):
        medians = group_quantiles(rest, groups, column, {name: 0.5}).withColumnsRenamed(own)
        ranked = ranked.join(medians, same_group, "left").drop(*own.values())
    return out.unionByName(ranked.select(*columns))


def repair_coordinates(points: DataFrame, lat: str, lng: str,
                       lat_range=BRAZIL_LAT, lng_range=BRAZIL_LNG) -> DataFrame:
    """Repair points outside the box: sign errors first, then lost decimal points.

    Adds ``lat_repaired``, ``lng_repaired`` and ``repair_status`` ('valid',
    'sign_fixed', 'decimal_fixed' or 'unrepairable', the point then unchanged).
    """
    la, ln = F.col(lat), F.col(lng)
    candidates = [
        ((-la, ln), "sign_fixed"), ((la, -ln), "sign_fixed"), ((-la, -ln), "sign_fixed"),
        ((la / 10, ln / 10), "decimal_fixed"), ((la / 100, ln / 100), "decimal_fixed"),
        ((la / 1000, ln / 1000), "decimal_fixed"),
    ]
    inside = in_box(la, ln, lat_range, lng_range)
    lat_expr = F.when(inside, la)
    lng_expr = F.when(inside, ln)
    status = F.when(inside, F.lit("valid"))
    for (clat, clng), label in candidates:
        ok = in_box(clat, clng, lat_range, lng_range)
        lat_expr = lat_expr.when(ok, clat)
        lng_expr = lng_expr.when(ok, clng)
        status = status.when(ok, F.lit(label))
    return points.withColumns({
        "lat_repaired": lat_expr.otherwise(la),
        "lng_repaired": lng_expr.otherwise(ln),
        "repair_status": status.otherwise(F.lit("unrepairable")),
    })


def valid_box_flag(lat, lng) -> Column:
    """1 inside the country box, else 0."""
    return flag(in_box(lat, lng, BRAZIL_LAT, BRAZIL_LNG))


def city_centroids(points: DataFrame, city: str, state: str, lat: str, lng: str, min_support: int = 3,
                   count_name: str = "zip_codes_in_city") -> DataFrame:
    """Unweighted mean point per (city, state) having at least ``min_support`` rows."""
    return (points.groupBy(city, state)
            .agg(F.avg(lat).alias(lat), F.avg(lng).alias(lng), F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= min_support))


def state_centroids(points: DataFrame, state: str, city: str, lat: str, lng: str,
                    count_name: str = "cities_in_state") -> DataFrame:
    """Unweighted mean point per state and the number of its distinct (non-NULL) cities."""
    return points.groupBy(state).agg(F.avg(lat).alias(lat), F.avg(lng).alias(lng),
                                     F.count_distinct(city).alias(count_name))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    lat1, lng1, lat2, lng2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lng1, lat2, lng2))
    r = F.lit(6371.0)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.sin(dlat / 2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlng / 2) ** 2
    return 2 * r * F.asin(F.sqrt(a))
