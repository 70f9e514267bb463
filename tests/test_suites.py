"""Check suites read each model's stored rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.functions.text import normalize_text
from starforge.operators.checks import Check, run_checks
from starforge.plans.models import Models
from starforge.plans.quality import run_suites


def test_models_are_not_built_again_for_their_checks(spark, tmp_path, capsys):
    sellers = spark.createDataFrame(
        [("a", "01000", "São Paulo", "SP"), ("b", "0100", None, "XX")],
        "seller_id string, seller_zip_code_prefix string, city string, seller_state string")
    models = Models(spark, str(tmp_path))
    models.put("stg_sellers", sellers.withColumn("seller_city_normalized", normalize_text("city")))
    results = run_suites(models, ["stg_sellers"], None)
    results.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert {r.check_name for r in results.collect() if r.failures} == {
        "regex_seller_zip_code_prefix", "not_null_seller_city_normalized", "in_set_seller_state"}


def test_failing_rows_of_many_tasks_fill_one_file(spark, tmp_path):
    rows = spark.range(400).repartition(8).select("id", F.lit(None).cast("string").alias("name"))
    found = run_checks(spark, "rows", rows, [Check("not_null", "name"), Check("unique", "id")], None, str(tmp_path)).collect()
    assert [(r.check_name, r.failures) for r in found] == [("not_null_name", 400), ("unique_id", 0)]
    assert len(list((tmp_path / "rows" / "check_name=not_null_name").glob("*.parquet"))) == 1
    empty = spark.read.parquet(str(tmp_path / "rows" / "check_name=unique_id"))
    assert empty.count() == 0 and dict(empty.dtypes)["id"] == "bigint"
