"""The job catalog: every runnable job by name, and SQL stating the result of each
job whose output is fully determined, for checking against another engine.

A job is a public function of ``jobs``, or one of the streaming modules whose
name ends in ``_job``.  Its SQL is the constant named after it, beside the code that computes
the result.  The SQL is written for DuckDB over the source tables registered as
views under their own names; identical repeated rows are removed with
``SELECT DISTINCT`` there, as the jobs do.
"""

from __future__ import annotations

import inspect

from shelfwise.operators import backtest, catalog, demand, ledger, procurement, replan, revenue, scenarios, shortages, stock, stock_audit
from shelfwise.plans import jobs, reports
from shelfwise.sources import io
from shelfwise.streaming import feeds, live_ledger


def _own_functions(module) -> dict:
    return {name: f for name, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not name.startswith("_")}


JOBS = {**_own_functions(jobs),
        **{name.removesuffix("_job"): f for module in (feeds, live_ledger) for name, f in _own_functions(module).items() if name.endswith("_job")}}

_STATEMENTS = {name: text for module in (backtest, catalog, demand, ledger, procurement, replan, revenue, scenarios, shortages, stock, stock_audit, reports, io)
               for name, text in vars(module).items() if name.endswith("_SQL")}

RESULT_SQL = {
    **{name: _STATEMENTS[f"{name.upper()}_SQL"] for name in JOBS if f"{name.upper()}_SQL" in _STATEMENTS},
    # Results stated under another name.
    "ingest_raw_tables": io.INGEST_PARQUET_SQL,
    "ad_hoc_sql": jobs.AD_HOC_EXAMPLE_RESULT_SQL,
    "opportunity_rollup": reports.OPPORTUNITY_SUMMARY_SQL,
    "streaming_sales_ingest": feeds.VALID_SALES_SQL,
    "streaming_daily_revenue": revenue.DAILY_REVENUE_SQL,
    "streaming_reorder_alerts": stock.REORDER_ALERTS_SQL,
    "streaming_inventory_ledger": ledger.INVENTORY_LEDGER_SQL,
}
