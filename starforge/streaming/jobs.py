"""Runnable streaming jobs: (session, raw folder) -> final stored result."""

from __future__ import annotations

from ..plans.models import Models
from ..session import apply_job_conf, scratch_dir
from ..sources.raw import table_path
from . import carts as K
from . import orders as O


def _stream_source(root: str, name: str) -> str:
    """A file-stream source for one raw table: its folder, or a pattern matching its single file."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_stage_orders(spark, root):
    """Stage raw orders read as a stream; returns the stored staged rows."""
    apply_job_conf(spark)
    work = scratch_dir(spark, "stream_stage_orders")
    O.stage_orders_stream(spark, _stream_source(root, "raw_orders"), f"{work}/staged", f"{work}/quarantine",
                          f"{work}/checkpoint")
    return O.read_staged(spark, f"{work}/staged")


def stream_monthly_revenue(spark, root):
    """Monthly revenue kept current by a stateful stream over arriving orders."""
    apply_job_conf(spark)
    work = scratch_dir(spark, "stream_monthly_revenue")
    m = Models(spark, root)
    O.order_line_totals(m.get("stg_order_items")).write.mode("overwrite").parquet(f"{work}/line_totals")
    O.monthly_revenue_stream(spark, _stream_source(root, "raw_orders"), f"{work}/line_totals", f"{work}/totals",
                             f"{work}/checkpoint")
    return O.read_monthly_revenue(spark, f"{work}/totals")


def stream_abandoned_carts(spark, root):
    """Filled carts that no purchase followed within seven days, from streams of visits and orders."""
    apply_job_conf(spark)
    work = scratch_dir(spark, "stream_abandoned_carts")
    K.cart_stream(spark, _stream_source(root, "raw_site_visits"), f"{work}/carts", f"{work}/latest", f"{work}/visits_checkpoint")
    O.stage_orders_stream(spark, _stream_source(root, "raw_orders"), f"{work}/orders", f"{work}/quarantine", f"{work}/orders_checkpoint")
    return K.abandoned_carts(K.read_carts(spark, f"{work}/carts", f"{work}/latest"), O.read_staged(spark, f"{work}/orders"),
                             Models(spark, root).get("stg_customers"))
