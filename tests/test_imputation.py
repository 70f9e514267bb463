"""Estimated coordinates of zips without a point, on a few made-up locations."""

from __future__ import annotations

from starforge.plans.intermediate import impute_missing_zips, missing_zip_locations


def test_missing_zips_take_the_city_mean_then_the_state_mean(spark):
    known = spark.createDataFrame(
        [("01001", "alfa", "SP", -20.0, -40.0), ("01002", "alfa", "SP", -22.0, -42.0), ("01003", "alfa", "SP", -24.0, -44.0),
         ("01004", "beta", "SP", -30.0, -50.0)],
        "geolocation_zip_code_prefix string, geolocation_city_normalized string, geolocation_state string, "
        "consolidated_lat double, consolidated_lng double")

    def side(name, rows):
        return spark.createDataFrame(rows, f"{name}_zip_code_prefix string, {name}_city_normalized string, "
                                           f"{name}_city_original string, {name}_state string")

    customers = side("customer", [("01001", "alfa", "Alfa", "SP"), ("09001", "alfa", "Alfa", "SP"), ("09001", "alfa", "Alfa", "SP"),
                                  ("09002", "beta", "Beta", "SP"), ("09003", "gama", "Gama", "RJ"), (None, None, None, None)])
    sellers = side("seller", [("09001", "alfa", "Alfa", "SP")])
    out = {r.geolocation_zip_code_prefix: r for r in impute_missing_zips(
        known, missing_zip_locations(known, customers, sellers)).collect()}
    assert set(out) == {"09001", "09002"}
    city, state = out["09001"], out["09002"]
    assert (city.consolidated_lat, city.consolidated_lng, city.found_in_sources) == (-22.0, -42.0, "customer,seller")
    assert (city.coordinate_source, city.zip_codes_in_city) == ("estimated_from_city_average", 3)
    assert (state.consolidated_lat, state.consolidated_lng) == (-24.0, -44.0)
    assert (state.coordinate_source, state.cities_in_state) == ("estimated_from_state_average", 2)
