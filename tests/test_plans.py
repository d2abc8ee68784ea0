"""Plan shapes: no cartesian products or Python UDFs; filters reach the scan; results do not
depend on partitioning; empty inputs do not raise."""

from __future__ import annotations

import pytest

import builders as b
from shelfwise.plans.catalog import JOBS
from shelfwise.operators import ledger, revenue, scenarios
from shelfwise.sources.tables import Tables

BATCH_JOBS = sorted(n for n in JOBS if not n.startswith("streaming_") and n != "ingest_raw_tables")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_or_python_udf(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_window_filter_reaches_scan(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = _plan(scenarios.event_demand_lift(t.sales))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_projection_is_pruned(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = _plan(revenue.sales_financials(t.sales))
    assert "customer_type" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    t = Tables(spark, sf0001)
    a = ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products)
    c = ledger.rebuild_snapshots(t.opening.repartition(7), t.sales.repartition(13, "product_id"),
                                 t.orders.repartition(3), t.products.repartition(5))
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_empty_inputs(spark):
    empty_sales = b.sales(spark)
    empty_snaps = b.snapshots(spark)
    p = b.products(spark, dict(product_id="P"))
    assert revenue.daily_revenue(empty_sales).count() == 0
    assert revenue.sales_totals(empty_sales).collect()[0].lines == 0
    assert revenue.seasonality_extremes(empty_sales).count() == 1
    assert ledger.lost_sales(ledger.rebuild_snapshots(b.opening(spark), empty_sales, b.orders(spark), p)).count() == 0
    assert scenarios.event_stockout_loss(empty_sales, empty_snaps).count() == 0


def _nodes(plan):
    """Every node of a physical plan, depth first (adaptive plans are walked through their input)."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.inputPlan())
            continue
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def _reduced(node) -> bool:
    """Whether rows reaching ``node`` were first aggregated or limited."""
    names = {n.nodeName() for n in _nodes(node)}
    return bool(names & {"HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                         "GlobalLimit", "CollectLimit", "LocalTableScan"})


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_window_over_a_whole_fact(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan()
    for node in _nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert _reduced(node.child()), f"{name}: unpartitioned window over unreduced rows"


def test_window_check_flags_a_raw_window(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = Tables(spark, sf0001).sales.select("date", F.row_number().over(Window.orderBy("date")).alias("n"))
    windows = [n for n in _nodes(raw._jdf.queryExecution().executedPlan()) if n.nodeName() == "Window"]
    assert windows and not _reduced(windows[0].child())
    daily = revenue.daily_revenue(Tables(spark, sf0001).sales)
    ok = daily.select("date", F.row_number().over(Window.orderBy("date")).alias("n"))
    windows = [n for n in _nodes(ok._jdf.queryExecution().executedPlan()) if n.nodeName() == "Window"]
    assert windows and _reduced(windows[0].child())


@pytest.mark.parametrize("name", ["disruption_demand", "disruption_loss", "period_activity", "event_stockout_loss",
                                  "event_demand_lift"])
def test_date_windows_reach_the_scan(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    scans = [line for line in plan.split("\n") if "PushedFilters" in line and "date" in line.split("ReadSchema")[-1]]
    assert any("LessThanOrEqual(date," in s for s in scans), f"{name}: no date range pushed to a scan"
