"""Geography quality: city match keys, zip primary locations, dependency
conflicts, consistency of customer addresses, fuzzy spellings and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import city_key, standardize_code, trim_ws
from ..operators.fuzzy import connected_components, near_duplicate_pairs, sound_alike_pairs
from ..operators.geo import haversine_km
from ..operators.geo import repair_coordinates as _repair
from ..operators.stats import group_quantiles


def canonical_city_names(raw_customers: DataFrame, raw_sellers: DataFrame, raw_geolocation: DataFrame) -> DataFrame:
    """Every distinct raw city spelling and its match key (computed once per spelling)."""
    spellings = (raw_customers.select(F.col("customer_city").alias("city_raw"))
                 .unionByName(raw_sellers.select(F.col("seller_city").alias("city_raw")))
                 .unionByName(raw_geolocation.select(F.col("geolocation_city").alias("city_raw")))
                 .where(F.col("city_raw").isNotNull()).distinct())
    return spellings.select("city_raw", city_key("city_raw").alias("city_key"))


def _keyed_city_counts(stg_geolocation: DataFrame) -> DataFrame:
    """(zip, city_key, state) point counts; the key is computed per distinct spelling."""
    per_spelling = (stg_geolocation
                    .where(F.col("geolocation_city_original").isNotNull() & F.col("geolocation_state").isNotNull())
                    .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"),
                             F.col("geolocation_city_original").alias("_city"),
                             F.col("geolocation_state").alias("state"))
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_spelling.withColumn("city_key", city_key("_city"))
            .groupBy("zip", "city_key", "state").agg(F.sum("_n").alias("points")))


def zip_primary_location(stg_geolocation: DataFrame) -> DataFrame:
    """One (city_key, state) per zip: most points, ties to the smaller key, then state."""
    pairs = _keyed_city_counts(stg_geolocation)
    best = F.min(F.struct((-F.col("points")).alias("_neg"), "city_key", "state"))
    agg = pairs.groupBy("zip").agg(best.alias("_b"), F.sum("points").alias("zip_points"),
                                   F.count(F.lit(1)).alias("pairs"))
    return agg.select("zip", F.col("_b.city_key").alias("city_key"), F.col("_b.state").alias("state"),
                      (-F.col("_b._neg")).cast("long").alias("points"),
                      F.col("zip_points").cast("long"), F.col("pairs").cast("long"))


def zip_dependency_conflicts(stg_geolocation: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Keys that should determine one value but carry several."""
    spellings = (stg_geolocation.where(F.col("geolocation_city_original").isNotNull())
                 .select(F.col("geolocation_zip_code_prefix").alias("key_value"),
                         F.col("geolocation_city_original").alias("_city")).distinct())
    zip_city = (spellings.select("key_value", city_key("_city").alias("_v"))
                .groupBy("key_value").agg(F.count_distinct("_v").alias("distinct_values"))
                .select(F.lit("zip_city").alias("kind"), "key_value", "distinct_values"))
    zip_state = (stg_geolocation.where(F.col("geolocation_state").isNotNull())
                 .groupBy(F.col("geolocation_zip_code_prefix").alias("key_value"))
                 .agg(F.count_distinct("geolocation_state").alias("distinct_values"))
                 .select(F.lit("zip_state").alias("kind"), "key_value", "distinct_values"))
    cat = (raw_translation.groupBy(trim_ws("product_category_name").alias("key_value"))
           .agg(F.count_distinct(trim_ws("product_category_name_english")).alias("distinct_values"))
           .select(F.lit("category_english").alias("kind"), "key_value", "distinct_values"))
    out = zip_city.unionByName(zip_state).unionByName(cat)
    return out.where(F.col("distinct_values") >= 2).select(
        "kind", "key_value", F.col("distinct_values").cast("long"))


def geo_consistency(stg_customers: DataFrame, primary: DataFrame) -> DataFrame:
    """Customer records whose city or state contradicts their zip's primary location."""
    prim = primary.select(F.col("zip"), F.col("city_key").alias("primary_city_key"),
                          F.col("state").alias("primary_state"))
    c = stg_customers.where(F.col("customer_zip_code_prefix").isNotNull()).select(
        "customer_id", F.col("customer_zip_code_prefix").alias("zip"), "customer_city_original", "customer_state")
    j = c.join(prim, "zip", "inner").withColumn("customer_city_key", city_key("customer_city_original"))
    city_mismatch = F.coalesce(F.col("customer_city_key") != F.col("primary_city_key"), F.lit(False))
    state_mismatch = F.coalesce(F.col("customer_state") != F.col("primary_state"), F.lit(False))
    out = j.select("customer_id", "zip", "customer_city_key", "customer_state", "primary_city_key", "primary_state",
                   city_mismatch.alias("city_mismatch"), state_mismatch.alias("state_mismatch"))
    return out.where(F.col("city_mismatch") | F.col("state_mismatch"))


def city_candidates(raw_geolocation: DataFrame, raw_customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Distinct (state, city_key) pairs over all three sources, NULLs and empty keys ignored."""
    sides = [(raw_geolocation, "geolocation"), (raw_customers, "customer"), (raw_sellers, "seller")]
    spellings = None
    for df, p in sides:
        s = df.select(standardize_code(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("_city"))
        spellings = s if spellings is None else spellings.unionByName(s)
    spellings = spellings.where(F.col("state").isNotNull() & F.col("_city").isNotNull()).distinct()
    keyed = spellings.select("state", city_key("_city").alias("city_key"))
    return keyed.where(F.col("city_key") != "").distinct()


def fuzzy_city_matches(candidates: DataFrame, max_distance: int = 2) -> DataFrame:
    """Distinct match keys within a state at most ``max_distance`` edits apart."""
    pairs = near_duplicate_pairs(candidates, ["state"], "city_key", max_distance)
    return pairs.select("state", F.col("key_a").alias("city_key_a"), F.col("key_b").alias("city_key_b"), "distance")


def city_sound_matches(candidates: DataFrame) -> DataFrame:
    """Distinct match keys within a state whose words sound alike, however many letters differ."""
    pairs = sound_alike_pairs(candidates, ["state"], "city_key")
    return pairs.select("state", F.col("key_a").alias("city_key_a"), F.col("key_b").alias("city_key_b"), "distance")


def city_spelling_clusters(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Connected components of near-duplicate spellings per state, named by their smallest key."""
    labels = connected_components(candidates, matches, ["state"], "city_key", "city_key_a", "city_key_b")
    sizes = labels.groupBy("state", "component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, ["state", "component"], "inner").select(
        "state", "city_key", F.col("component").alias("cluster_key"), "cluster_size")


def repair_geolocation(stg_geolocation: DataFrame) -> DataFrame:
    """Every staged point with its repaired coordinates and repair status."""
    r = _repair(stg_geolocation, "geolocation_lat", "geolocation_lng")
    return r.select("geolocation_zip_code_prefix",
                    F.col("geolocation_lat").alias("lat_original"), F.col("geolocation_lng").alias("lng_original"),
                    "lat_repaired", "lng_repaired", "repair_status")



def geo_outlier_points(consolidated: DataFrame) -> DataFrame:
    """Consolidated points far from the other points of their state.

    Each point's great-circle distance to its state's exact median point is
    compared with the state's upper quartile fence of those distances
    (Q3 + 1.5 IQR); points beyond the fence are returned.
    """
    keys = ["geolocation_state"]
    pts = consolidated.select("geolocation_zip_code_prefix", "geolocation_city_normalized", "geolocation_state",
                              "consolidated_lat", "consolidated_lng")
    lat_c = group_quantiles(pts, keys, "consolidated_lat", {"_clat": 0.5})
    lng_c = group_quantiles(pts, keys, "consolidated_lng", {"_clng": 0.5}).withColumnRenamed(
        "geolocation_state", "_s2")
    centre = lat_c.join(lng_c, lat_c["geolocation_state"].eqNullSafe(lng_c["_s2"]), "inner") \
        .select(F.col("geolocation_state").alias("_s"), "_clat", "_clng")
    with_d = pts.join(centre, pts["geolocation_state"].eqNullSafe(centre["_s"]), "inner").withColumn(
        "distance_km", haversine_km("consolidated_lat", "consolidated_lng", "_clat", "_clng"))
    fences = group_quantiles(with_d, keys, "distance_km", {"_q1": 0.25, "_q3": 0.75}).select(
        F.col("geolocation_state").alias("_f"),
        (F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))).alias("upper_fence_km"))
    j = with_d.join(fences, with_d["geolocation_state"].eqNullSafe(fences["_f"]), "inner")
    return j.where(F.col("distance_km") > F.col("upper_fence_km")).select(
        "geolocation_zip_code_prefix", "geolocation_city_normalized", "geolocation_state", "consolidated_lat",
        "consolidated_lng", "distance_km", "upper_fence_km")
