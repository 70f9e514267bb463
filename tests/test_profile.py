"""Profiles against DuckDB's exact counts; sketches within their allowed error."""

from __future__ import annotations

import os

import duckdb
import pytest

from starforge.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_counts_match_duckdb(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = jobs.profile_columns(spark, root).collect()
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in jobs.approx_distinct_profile(spark, root).collect()}
    con = duckdb.connect()
    assert len(exact) == 53
    for r in exact:
        q = (f'SELECT count(*), count("{r.column_name}"), count(DISTINCT "{r.column_name}") '
             f"FROM read_parquet('{root}/{r.table_name}.parquet')")
        n, nn, d = con.execute(q).fetchone()
        assert (r.row_count, r.null_count, r.distinct_count) == (n, n - nn, d), (r.table_name, r.column_name)
        a = approx[(r.table_name, r.column_name)]
        assert abs(a - d) <= 0.05 * d, (r.table_name, r.column_name, a, d)


def test_approx_price_quartiles_within_rank_error(spark, sf001):
    import math

    from pyspark.sql import functions as F

    from starforge.plans import reports as R
    from starforge.plans.models import Models
    m = Models(spark, sf001)
    cats = R.category_label(m.get("translate_categories"))
    lines = (m.get("stg_order_items").select("product_id", "price").join(cats, "product_id", "left")
             .withColumn("category", F.coalesce("category", F.lit("uncategorized")))
             .where(F.col("price").isNotNull()))
    prices = {}
    for r in lines.collect():
        prices.setdefault(r.category, []).append(r.price)
    got = {r.category: r for r in jobs.approx_price_quartiles(spark, sf001).collect()}
    assert set(got) == set(prices)
    for cat, vals in prices.items():
        vals.sort()
        n = len(vals)
        r = got[cat]
        assert r.lines == n

        def exact(q):
            return vals[max(1, math.ceil(min(max(q, 0.0), 1.0) * n)) - 1]

        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in vals and exact(p - 0.01) <= v <= exact(p + 0.01), (cat, p, v)
