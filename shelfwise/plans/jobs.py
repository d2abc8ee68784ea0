"""Runnable jobs: each binds a folder of source tables to an operator.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame over the
whole tables of that folder, at the operators' default parameters.  Jobs
that must also persist results (ledgers, backtests, JSON reports, stream
sinks) write under a fresh folder in the cluster's shared checkpoint folder
and return the result read back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfwise.operators import (
    approx,
    backtest,
    catalog,
    demand,
    forecast,
    ledger,
    policies,
    procurement,
    quality,
    replan,
    revenue,
    risk,
    scenarios,
    shortages,
    stock,
    stock_audit,
    summaries,
)
from shelfwise.plans import reports
from shelfwise.sources import io
from shelfwise.sources.schemas import WAREHOUSE_SHARES
from shelfwise.sources.tables import Tables, read_table, run_dir, shared_dir


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Sources and sinks -----------------------------------------------------------

# Catalog database of the stored tables written by ``ingest_raw_tables``.
STORED_DATABASE = "supply"


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine tables into stored Parquet catalog tables (and CSV copies); row counts per table.

    Fact tables are bucketed on their de-duplication columns, so reports over
    ``StoredTables(spark, "supply")`` skip the de-duplication shuffle.  A
    later run replaces the tables of the one before.
    """
    return io.ingest_tables(spark, folder, f"{shared_dir(spark).rstrip('/')}/ingested", database=STORED_DATABASE)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the nine source tables as stored, repeats included."""
    return io.table_counts(_t(spark, folder))


# Example of a parameterised ad hoc query: revenue per warehouse between two dates.
AD_HOC_EXAMPLE = """
SELECT warehouse_id, count(*) AS lines, sum(units_sold) AS units, sum(revenue) AS revenue
FROM sales_records
WHERE date BETWEEN :start AND :end
GROUP BY warehouse_id
"""


# The same question as DuckDB SQL with the dates written in.
AD_HOC_EXAMPLE_RESULT_SQL = """
SELECT warehouse_id, count(*) AS lines, sum(units_sold) AS units, sum(revenue) AS revenue
FROM sales_records
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY warehouse_id
"""


def ad_hoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterised SQL text over the registered tables."""
    return io.run_sql(spark, _t(spark, folder), AD_HOC_EXAMPLE,
                      start=dt.date(2023, 1, 1), end=dt.date(2024, 12, 31))


# Reports -----------------------------------------------------------------------

BASELINE_SCHEMA = ("stockout_days bigint, stockout_rate_pct double, total_revenue double, total_profit double, "
                   "total_orders bigint, total_procurement double, avg_order_value double, on_time_pct double, "
                   "discount_capture_pct double, estimated_lost_revenue double")


def baseline_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten headline KPIs, saved as a JSON report and read back."""
    t = _t(spark, folder)
    row = reports.baseline_metrics(t.dealt("inventory_snapshots"), t.sales, t.orders, t.products)
    path = io.save_report(row, run_dir(spark, "baseline_metrics"))
    return io.read_report(spark, path, _schema(BASELINE_SCHEMA))


def exploration_key_findings(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising growth, seasonality, the top category, stockout spread and purchasing."""
    t = _t(spark, folder)
    return reports.key_findings(t.sales, t.products, t.snapshots, t.orders)


SCENARIOS_SCHEMA = ("scenario string, type string, amount double, affected bigint, mean_value double, "
                    "share_pct double, total_opportunity double, improvement_potential_pct double")


def failure_scenarios_report(spark: SparkSession, folder: str) -> DataFrame:
    """Five priced failure scenarios and their rollup, saved as JSON and read back."""
    t = _t(spark, folder)
    rows = reports.failure_scenarios(spark, t.sales, t.snapshots, t.orders, t.products, t.suppliers, t.quotes)
    path = io.save_report(rows, run_dir(spark, "failure_scenarios"))
    return io.read_report(spark, path, _schema(SCENARIOS_SCHEMA))


def opportunity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row: what the failure scenarios could save, against spend and revenue, and the remaining-loss goal."""
    t = _t(spark, folder)
    rows = reports.scenario_summaries(spark, t.sales, t.snapshots, t.orders, t.products, t.suppliers, t.quotes)
    return reports.opportunity_summary(rows, t.sales, t.orders)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight data checks and the overall verdict (at most one failure allowed)."""
    t = _t(spark, folder)
    return quality.data_quality_report(t.sales, t.snapshots, t.orders, t.suppliers, t.products)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: table sizes, money totals, rates and how many data checks pass."""
    return reports.dataset_summary(_t(spark, folder))


def _schema(ddl: str):
    return DataType.fromDDL(ddl)


# Ledger and backtest -----------------------------------------------------------

def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the catalog table ``supply.<name>`` in a new shared folder; return it."""
    return io.store_table(spark, df, STORED_DATABASE, name, run_dir(spark, name))


def inventory_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt end-of-day snapshots, written as a table and read back."""
    t = _t(spark, folder)
    led = ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products)
    written = _written(spark, led, "inventory_ledger")
    return written.select("date", "product_id", "warehouse_id", "units_on_hand", "units_on_order",
                          "reorder_point", "receipts", "demand", "stockout")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.rebuild_snapshots(t.opening, t.sales, t.orders, t.products)


def default_opening_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Ten days of base demand per product and warehouse; the ledger that starts from it is written as a table."""
    t = _t(spark, folder)
    opening = ledger.default_opening_stock(t.products, t.warehouses)
    _written(spark, ledger.rebuild_snapshots(opening, t.sales, t.orders, t.products), "default_stock_ledger")
    return opening


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Opening stock, receipts and demand per stocked key and day of the span, zero-filled."""
    t = _t(spark, folder)
    return ledger.stock_movements(t.opening, t.sales, t.orders)


def units_on_order(spark: SparkSession, folder: str) -> DataFrame:
    """Units ordered and not yet arrived per stocked key and day of the span."""
    t = _t(spark, folder)
    return ledger.units_on_order(t.opening, t.orders)


def lost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per stocked key: demand served, demand lost to empty shelves and days with unmet demand."""
    return ledger.lost_sales(_ledger(spark, folder))


def ledger_lost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lost per product and month from demand the rebuilt ledger could not serve."""
    t = _t(spark, folder)
    return ledger.ledger_lost_revenue(_ledger(spark, folder), t.products)


def reorder_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Policy orders against recorded demand; orders and implied snapshots written as tables."""
    t = _t(spark, folder)
    # Demand per key-day is shared by the replay and the implied snapshots; it
    # is written once (its size is keys x days, not sales lines).
    demand = _written(spark, ledger.daily_demand(t.sales), "backtest_demand")
    orders = _written(spark, backtest.reorder_policy_backtest(t.opening, t.sales, t.products, t.suppliers,
                                                              demand=demand), "backtest_orders")
    snaps = backtest.backtest_snapshots(t.opening, t.sales, t.products, orders, demand=demand)
    _written(spark, snaps, "backtest_snapshots")
    return orders


def policy_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recorded demand the reorder policy would serve at multipliers 0.3 to 0.6."""
    t = _t(spark, folder)
    return backtest.policy_fill_rate(t.opening, t.sales, t.products, t.suppliers)


def reorder_policy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spend and stockouts of the reorder policy at reorder-point multipliers 0.3 to 0.6."""
    t = _t(spark, folder)
    return backtest.reorder_policy_sweep(t.opening, t.sales, t.products, t.suppliers)


COMPARISON_SCHEMA = ("policy string, orders bigint, spend decimal(38,2), discount_pct double, stockout_rate_pct double, "
                     "units_lost bigint, lost_revenue decimal(38,2)")


def policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The present reorder policy beside a demand-driven one; orders written as a table, the comparison as a JSON report."""
    t = _t(spark, folder)
    replayed = _written(spark, policies.replay_policies(t.opening, t.sales, t.products, t.suppliers), "policy_replays")
    _written(spark, policies.policy_orders(replayed), "policy_orders")
    path = io.save_report(policies.policy_comparison(replayed, t.products), run_dir(spark, "policy_comparison"))
    return io.read_report(spark, path, _schema(COMPARISON_SCHEMA))


def supplier_disruption_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier, units and revenue lost if its deliveries stopped for three weeks under the reorder policy."""
    t = _t(spark, folder)
    return policies.supplier_disruption_test(t.opening, t.sales, t.products, t.suppliers)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded stock against the rebuilt ledger per key; the differing days are written as a table."""
    t = _t(spark, folder)
    found = _written(spark, stock_audit.stock_reconciliation(_ledger(spark, folder), t.snapshots), "stock_reconciliation")
    _written(spark, found.select("product_id", "warehouse_id", F.inline("differences")), "stock_differences")
    return found.drop("differences")


def stockout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each stocked key is to run empty within 14 days, learned from history, for the last quarter."""
    t = _t(spark, folder)
    return risk.stockout_risk(t.snapshots, t.sales, t.products, t.suppliers, t.events)


def stock_pooling_benefit(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the lost sales that stock in its other warehouses could have covered."""
    t = _t(spark, folder)
    return stock_audit.stock_pooling_benefit(t.opening, t.sales, t.orders, t.products)


def stockout_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stockout episode, what it cost, and whether a late delivery, a late order or a missing order caused it."""
    t = _t(spark, folder)
    return shortages.stockout_causes(t.snapshots, t.orders, t.products)


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers between a product's warehouses that fill shortages before anything is bought."""
    t = _t(spark, folder)
    return shortages.stock_transfer_plan(t.snapshots, t.products)


# Catalog and demand ------------------------------------------------------------

def catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """SKU prefix, display name and tier-adjusted list price per product."""
    return catalog.catalog_entries(_t(spark, folder).products)


def product_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, safety-stock days and reorder point recomputed per product."""
    return catalog.product_policy(_t(spark, folder).products)


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Product counts, price range and mean margin by category, tier, supplier and overall."""
    return catalog.catalog_profile(_t(spark, folder).products)


def category_day_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Month, weekday, trend and event demand factors per category and day of the span."""
    t = _t(spark, folder)
    return demand.category_day_factors(t.products, t.events)


def expected_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per product and day of the span from base demand and the factors."""
    t = _t(spark, folder)
    return demand.expected_demand(t.products, t.events)


def demand_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per product and day split evenly over its stocked warehouses."""
    t = _t(spark, folder)
    return demand.demand_plan(t.products, t.events, t.opening)


def demand_plan_by_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units split over stocked warehouses by their past sales of each product."""
    t = _t(spark, folder)
    return demand.demand_plan_by_sales_mix(t.products, t.events, t.opening, t.sales)


def demand_plan_by_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units split over stocked warehouses in proportion to their capacity."""
    t = _t(spark, folder)
    return demand.demand_plan_by_capacity(t.products, t.events, t.opening, t.warehouses)


def demand_plan_fixed_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units split over all warehouses by their planned shares."""
    t = _t(spark, folder)
    return demand.demand_plan_fixed_shares(t.products, t.events, read_table(spark, folder, "warehouse_shares", WAREHOUSE_SHARES))


def warehouse_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Stock against capacity per warehouse and month: mean, peak, days over target, holding cost."""
    t = _t(spark, folder)
    return stock.warehouse_utilization(t.snapshots, t.warehouses)


def plan_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units against units sold per product and month over the span, with the plan's bias."""
    t = _t(spark, folder)
    return demand.plan_vs_actual(t.products, t.events, t.sales)


def revenue_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, revenue and revenue share per normalised customer type."""
    return revenue.revenue_by_customer_type(_t(spark, folder).sales)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units forecast per product for the last quarter, learned from the history before it."""
    t = _t(spark, folder)
    return forecast.demand_forecast(t.sales, t.products, t.events)


# Sales -------------------------------------------------------------------------

def sales_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sales line with recomputed revenue, cost and profit and a match flag."""
    return revenue.sales_financials(_t(spark, folder).raw("sales_records"))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue, profit, means per line and per selling day, and the date range."""
    return revenue.sales_totals(_t(spark, folder).sales)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and lines per sales date."""
    return revenue.daily_revenue(_t(spark, folder).sales)


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar year and growth over the previous year."""
    return revenue.yoy_growth(_t(spark, folder).sales)


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily revenue per year and month."""
    return revenue.monthly_profile(_t(spark, folder).sales)


def seasonality_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and low month of year by mean daily revenue and their ratio."""
    return revenue.seasonality_extremes(_t(spark, folder).sales)


def monthly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month with first, last, peak and low months flagged."""
    return revenue.monthly_revenue_summary(_t(spark, folder).sales)


def sales_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per warehouse."""
    return revenue.sales_by_warehouse(_t(spark, folder).sales)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per product category."""
    t = _t(spark, folder)
    return revenue.category_revenue(t.sales, t.products)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the highest revenue."""
    t = _t(spark, folder)
    return revenue.top_products(t.sales, t.products)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the highest revenue, with tier, units, profit, days and price."""
    t = _t(spark, folder)
    return revenue.product_performance(t.sales, t.products)


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row trailing mean of daily revenue."""
    return revenue.revenue_moving_average(_t(spark, folder).sales)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units by month, category and warehouse with subtotals and a grand total."""
    t = _t(spark, folder)
    return revenue.revenue_rollup(t.sales, t.products)


def approx_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each product's daily units."""
    return approx.approx_demand_quantiles(_t(spark, folder).sales)


def approx_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products sold per warehouse and month."""
    return approx.approx_products_sold(_t(spark, folder).sales)


def rolling_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold and usual line sizes per warehouse over the 28 days ending each day, from stored daily summaries."""
    stored = _written(spark, summaries.daily_sales_summaries(_t(spark, folder).sales), "daily_sales_summaries")
    return summaries.rolling_sales_profile(stored)


# Stock -------------------------------------------------------------------------

def stockout_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of end-of-day snapshots with zero stock."""
    return stock.stockout_rate(_t(spark, folder).snapshots)


def lost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lost to stockouts at base demand and list price."""
    t = _t(spark, folder)
    return stock.lost_revenue(t.snapshots, t.products)


def lost_revenue_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lost to stockouts at each product's observed mean units per line."""
    t = _t(spark, folder)
    return stock.lost_revenue_observed(t.snapshots, t.sales, t.products)


def stockouts_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots, stockouts and stockout percent per warehouse."""
    return stock.stockouts_by_warehouse(_t(spark, folder).snapshots)


def stockouts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots, stockouts and stockout percent per month and warehouse."""
    return stock.stockouts_by_month(_t(spark, folder).snapshots)


def stockouts_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with most stockout warehouse-days and their lost revenue."""
    t = _t(spark, folder)
    return stock.stockouts_by_product(t.snapshots, t.products)


def top_stockout_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most stockout snapshots."""
    t = _t(spark, folder)
    return stock.top_stockout_products(t.snapshots, t.products)


def reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest stock is below the product's reorder point, with the shortage."""
    t = _t(spark, folder)
    return stock.reorder_alerts(t.snapshots, t.products)


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days each key's latest stock lasts at its last 28 days of demand, against the supplier lead time."""
    t = _t(spark, folder)
    return stock.days_of_cover(t.snapshots, t.sales, t.products, t.suppliers)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and year, the capital tied up in stock and how often that stock was sold."""
    t = _t(spark, folder)
    return stock.inventory_turnover(t.snapshots, t.sales, t.products)


def reorder_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot key-days at or below the reorder point with nothing on order."""
    return stock.reorder_triggers(_t(spark, folder).snapshots)


# Procurement -------------------------------------------------------------------

def procurement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spend, mean value and size, on-time and discount shares."""
    return procurement.procurement_totals(_t(spark, folder).orders)


def lead_time_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lead-time spread per supplier beside the contract terms."""
    t = _t(spark, folder)
    return procurement.lead_time_variability(t.orders, t.suppliers)


def monthly_purchasing(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, spend, mean value and discount share per order month."""
    return procurement.monthly_purchasing(_t(spark, folder).orders)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Contract terms beside delivered performance per supplier."""
    t = _t(spark, folder)
    return procurement.supplier_scorecard(t.orders, t.suppliers)


def reliability_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers whose on-time share departs from stated reliability by over five points."""
    t = _t(spark, folder)
    return procurement.reliability_gaps(t.orders, t.suppliers)


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Goods, shipping and landed cost, discounted share and a rough savings estimate."""
    return procurement.cost_breakdown(_t(spark, folder).orders)


def consolidation_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier-days with two or more orders that could ship together."""
    return procurement.consolidation_candidates(_t(spark, folder).orders)


def consolidation_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping paid beyond the largest charge on multi-order supplier-days."""
    return procurement.consolidation_waste(_t(spark, folder).orders)


def number_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sequential order numbers PO-00001, ... by date, product, warehouse and order id."""
    return procurement.number_orders(_t(spark, folder).orders)


def reprice_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders repriced from catalog cost, weight and supplier terms, beside the recorded amounts."""
    t = _t(spark, folder)
    return procurement.reprice_orders(t.orders, t.products, t.suppliers)


def arrival_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Actual lead, arrival date and lateness per order."""
    t = _t(spark, folder)
    return procurement.arrival_schedule(t.orders, t.suppliers)


def order_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Standard order quantity per stocked key and whether it earns the volume discount."""
    t = _t(spark, folder)
    return procurement.order_sizing(t.opening, t.products, t.suppliers)


def discount_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Orders within 80 % of a volume-discount threshold, with the savings forgone."""
    t = _t(spark, folder)
    return procurement.discount_near_misses(t.orders, t.suppliers)


def near_miss_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Near-miss orders per one-percent band of the threshold ratio."""
    t = _t(spark, folder)
    return procurement.near_miss_histogram(spark, t.orders, t.suppliers)


def supplier_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Each order beside every other supplier's quote for its product."""
    t = _t(spark, folder)
    return procurement.supplier_alternatives(t.orders, t.quotes, t.suppliers)


def supplier_switch_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the best cheaper supplier saving over 5 % within a week's lead."""
    t = _t(spark, folder)
    return procurement.supplier_switch_savings(t.orders, t.quotes, t.suppliers)


# Scenarios ---------------------------------------------------------------------

def period_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per date and product over the whole reporting span, all categories."""
    t = _t(spark, folder)
    return scenarios.period_activity(t.sales, t.snapshots, t.products, demand.SPAN_START, demand.SPAN_END)


def revenue_by_event(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue beside every external event active that day."""
    t = _t(spark, folder)
    return scenarios.revenue_by_event(t.sales, t.events)


def event_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, percent change of mean daily revenue against the fourteen days before."""
    t = _t(spark, folder)
    return scenarios.event_impact(t.sales, t.events)


def event_demand_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, demand lift in the November spike against its mean daily units before."""
    return scenarios.event_demand_lift(_t(spark, folder).sales)


def event_stockout_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Spike revenue lost by products that stocked out during it."""
    t = _t(spark, folder)
    return scenarios.event_stockout_loss(t.sales, t.snapshots)


def disruption_demand(spark: SparkSession, folder: str) -> DataFrame:
    """For laptops, mean daily sales before the March disruption beside sales during it."""
    t = _t(spark, folder)
    return scenarios.disruption_demand(t.sales, t.products)


def disruption_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lost by laptops that stocked out during the March disruption."""
    t = _t(spark, folder)
    return scenarios.disruption_loss(t.snapshots, t.products)


def top_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest items of each failure scenario."""
    t = _t(spark, folder)
    items = scenarios.scenario_items(t.sales, t.snapshots, t.orders, t.products, t.suppliers, t.quotes)
    return scenarios.top_opportunities(items)


def supplier_savings_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Near-miss, consolidation and switching savings per current supplier."""
    t = _t(spark, folder)
    return scenarios.supplier_savings_by_supplier(t.orders, t.suppliers, t.quotes)


# Data checks -------------------------------------------------------------------

def check_non_negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: no snapshot has negative or missing stock."""
    return quality.check_non_negative_stock(_t(spark, folder).snapshots)


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: every sales date lies in the reporting span."""
    return quality.check_date_range(_t(spark, folder).raw("sales_records"))


def check_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Warn-only data check: December revenue exceeds the average month by 30 %."""
    return quality.check_seasonality(_t(spark, folder).sales)


def check_stockout_band(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: the stockout rate lies strictly between 2 % and 20 %."""
    return quality.check_stockout_band(_t(spark, folder).snapshots)


def check_supplier_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: each supplier's on-time share is within 0.15 of its reliability."""
    t = _t(spark, folder)
    return quality.check_supplier_reliability(t.orders, t.suppliers)


def check_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: monthly revenue trends upward."""
    return quality.check_growth_trend(_t(spark, folder).sales)


def check_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: no order id occurs twice."""
    return quality.check_unique_orders(_t(spark, folder).orders)


def check_sales_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Data check: at least 95 % of catalog products have sales."""
    t = _t(spark, folder)
    return quality.check_sales_coverage(t.sales, t.products)


def purchase_replan(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded purchases planned again; the plan and one combined order per day and supplier are written as tables."""
    t = _t(spark, folder)
    chosen = _written(spark, replan.purchase_replan(t.orders, t.products, t.suppliers, t.quotes, t.snapshots), "purchase_choices")
    plan = _written(spark, replan.share_shipments(chosen), "purchase_plan")
    _written(spark, replan.combined_orders(plan), "combined_orders")
    return plan
