"""Reorder-point policy backtest against recorded demand.

Each day of a key: the open order arriving today is received, demand is
served up to the stock (no backorders), and when stock is at or below the
reorder point with no order open, an order of the standard size is placed to
arrive after the supplier's contract lead time.  Orders feed back into stock,
so this is a fold, not a window.  The fold runs per key in the JVM with
Spark's ``aggregate`` higher-order function over the key's days, sorted; a
key's array has one element per day of the span, so memory per key is
bounded by the span, not by sales volume.  The fold keeps only the orders (and
a stockout count); daily snapshots come from the closed-form ledger with the
policy's orders as receipts, which reproduces the fold's stock exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM, cents, exact
from shelfwise.operators.demand import SPAN_END, SPAN_START
from shelfwise.operators.ledger import KEY, daily_demand, inventory_ledger, movement_grid, stocked_keys

ORDER = "struct<order_date: date, arrival_date: date>"


def policy_keys(opening: DataFrame, products: DataFrame, suppliers: DataFrame,
                multipliers: list[float] | None = None) -> DataFrame:
    """Stocked keys with their policy terms.

    ``reorder_point`` is the product's reorder_point_units, or, per given
    multiplier m, round half-even(base demand x 15 x m).  Keys of unknown
    products or suppliers get null terms and never order.
    """
    terms = suppliers.select("supplier_id", "moq_units", "lead_time_days",
                             "volume_discount_threshold_units", "volume_discount_pct")
    cat = products.select("product_id", "supplier_id", "base_demand_daily", "supply_days_target",
                          "reorder_point_units", F.col("unit_cost").alias("catalog_cost"))
    keys = stocked_keys(opening).join(cat, "product_id", "left").join(terms, "supplier_id", "left")
    size = F.greatest(F.col("base_demand_daily") * F.col("supply_days_target"), F.col("moq_units"))
    # An order placed at the end of a day arrives on a later day: a contract
    # lead below one day counts as one, which keeps the implied snapshots
    # (arrivals before sales) consistent with the fold.
    keys = (keys.withColumn("order_units", size.cast("long"))
            .withColumn("lead", F.when(F.col("lead_time_days").isNotNull(),
                                       F.greatest(F.lit(1), F.col("lead_time_days")))))
    if multipliers is None:
        return keys.withColumn("multiplier", F.lit(None).cast("double")) \
                   .withColumn("reorder_point", F.col("reorder_point_units"))
    ms = F.array(*[F.lit(float(m)) for m in multipliers])
    rp = F.bround(F.col("base_demand_daily") * 15 * exact("multiplier"), 0).cast("long")
    return keys.withColumn("multiplier", F.explode(ms)).withColumn("reorder_point", rp)


def _fold(days: F.Column, opening: F.Column, order_units: F.Column, lead: F.Column, reorder_point: Callable[[F.Column], F.Column],
          arrives: Callable[[F.Column], F.Column]) -> F.Column:
    """Replay the policy over ``days`` (sorted structs of date and demand).

    ``reorder_point`` gives the level that holds on a day, ``arrives`` the day
    on which an order due at a date really comes.
    """
    can_order = order_units.isNotNull() & lead.isNotNull()
    init = F.struct(opening.cast("long").alias("stock"), F.lit(0).cast("long").alias("open_units"),
                    F.lit(None).cast("date").alias("arrival"),
                    F.array().cast(f"array<{ORDER}>").alias("orders"),
                    F.lit(0).cast("long").alias("stockouts"),
                    F.lit(0).cast("long").alias("lost"))

    def step(acc, day):
        arrived = acc["arrival"].isNotNull() & (acc["arrival"] <= day["date"])
        available = acc["stock"] + F.when(arrived, acc["open_units"]).otherwise(0)
        stock = F.greatest(available - day["demand"], F.lit(0).cast("long"))
        still_open = acc["arrival"].isNotNull() & ~arrived
        place = can_order & F.coalesce(stock <= reorder_point(day), F.lit(False)) & ~still_open
        arrival = arrives(F.date_add(day["date"], lead))
        return F.struct(
            stock.alias("stock"),
            F.when(place, order_units).when(still_open, acc["open_units"]).otherwise(0).cast("long")
            .alias("open_units"),
            F.when(place, arrival).when(still_open, acc["arrival"]).alias("arrival"),
            F.when(place, F.concat(acc["orders"], F.array(F.struct(day["date"].alias("order_date"),
                                                                   arrival.alias("arrival_date")))))
            .otherwise(acc["orders"]).alias("orders"),
            (acc["stockouts"] + F.when(stock == 0, 1).otherwise(0)).cast("long").alias("stockouts"),
            (acc["lost"] + F.greatest(day["demand"] - available, F.lit(0).cast("long"))).cast("long").alias("lost"))

    return F.aggregate(days, init, step)


def demand_grid(keys: DataFrame, demand: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Demand per key and day of the span, 0 on days without sales; further columns of ``keys`` are kept."""
    none = keys.sparkSession.createDataFrame(
        [], "product_id string, warehouse_id string, date date, receipts long, on_order_change long")
    return movement_grid(keys, demand, none, start, end)


def replay_days(keys: DataFrame, days: DataFrame, reorder_point: Callable[[F.Column], F.Column] | None = None,
                arrives: Callable[[F.Column], F.Column] | None = None) -> DataFrame:
    """One row per row of ``keys`` with its orders, stockout days and units demanded and lost.

    ``days`` holds each key's array of days.  By default the key's
    ``reorder_point`` holds on every day and orders come when due.
    """
    extra = [c for c in keys.columns if c not in (*KEY, "opening_units")]
    result = _fold(F.col("days"), F.col("opening_units"), F.col("order_units"), F.col("lead"),
                   reorder_point or (lambda day: F.col("reorder_point")), arrives or (lambda due: due))
    demanded = F.aggregate(F.col("days"), F.lit(0).cast("long"), lambda acc, d: acc + d["demand"])
    # The days come first and the keys are hashed: the join then keeps the days' partitions, which follow their number,
    # without sorting them, and moves only the keys.
    return days.join(keys.hint("shuffle_hash"), KEY).select(*KEY, *extra, result.alias("r"), F.size("days").alias("key_days"),
                                       demanded.alias("units_demanded")).select(
        *KEY, *extra, F.col("r.orders").alias("orders"), F.col("r.stockouts").alias("stockout_rows"), "key_days",
        "units_demanded", F.col("r.lost").alias("units_lost"))


def replay(keys: DataFrame, sales: DataFrame, start=SPAN_START, end=SPAN_END,
           demand: DataFrame | None = None, arrives: Callable[[F.Column], F.Column] | None = None) -> DataFrame:
    """One row per key (and multiplier) with the policy's orders and stockout days."""
    if demand is None:
        demand = daily_demand(sales, start, end)
    grid = demand_grid(keys.select(*KEY, "opening_units").distinct(), demand, start, end)
    days = grid.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("date", "demand"))).alias("days"))
    return replay_days(keys, days, arrives=arrives)


def is_discounted() -> F.Column:
    """Whether a standard order reaches the supplier's volume-discount threshold."""
    return F.col("order_units") >= F.col("volume_discount_threshold_units")


def order_cost() -> F.Column:
    """One standard order's cost: units x catalog cost, less the volume discount, in cents."""
    total = (F.col("order_units") * F.col("catalog_cost")
             * F.when(is_discounted(), F.lit(1) - exact("volume_discount_pct")).otherwise(F.lit(1)))
    return cents(total)


def priced_orders(replayed: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The policy's orders, priced with the supplier's volume discount, after the columns ``labels`` of each replay."""
    labels = labels or []
    orders = replayed.select(*labels, *KEY, "supplier_id", "order_units", "catalog_cost",
                             "volume_discount_threshold_units", "volume_discount_pct",
                             F.inline("orders"))
    return orders.select(*labels, *KEY, "supplier_id", "order_date", "arrival_date",
                         F.col("order_units").alias("units_ordered"),
                         is_discounted().alias("volume_discount_applied"), order_cost().alias("total_cost"))


def reorder_policy_backtest(opening: DataFrame, sales: DataFrame, products: DataFrame,
                            suppliers: DataFrame, start=SPAN_START, end=SPAN_END,
                            demand: DataFrame | None = None) -> DataFrame:
    """The orders a reorder-point policy would have placed against recorded demand."""
    replayed = replay(policy_keys(opening, products, suppliers), sales, start, end, demand)
    return priced_orders(replayed)


def backtest_snapshots(opening: DataFrame, sales: DataFrame, products: DataFrame,
                       policy_orders: DataFrame, start=SPAN_START, end=SPAN_END,
                       demand: DataFrame | None = None) -> DataFrame:
    """Daily snapshots implied by the policy's orders (the ledger with them as receipts)."""
    return inventory_ledger(opening, sales, policy_orders, products, start, end, demand)


def reorder_policy_sweep(opening: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame,
                         multipliers=(0.3, 0.4, 0.5, 0.6), start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Orders, spend and stockouts of the policy at several reorder-point multipliers.

    All settings replay in one pass: each key's day array is built once and
    paired with every multiplier.  A key's orders all have the same size and
    price, so its spend is its order count times one order's cost and the
    sweep needs no per-order rows.
    """
    replayed = replay(policy_keys(opening, products, suppliers, list(multipliers)), sales, start, end)
    n = F.size("orders")
    per_key = replayed.select("multiplier", n.alias("n"), (n * order_cost()).alias("spend"),
                              "stockout_rows", "key_days")
    return (per_key.groupBy("multiplier")
            .agg(F.sum("n").cast("long").alias("orders"),
                 F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
                 F.sum("stockout_rows").cast("long").alias("stockout_rows"),
                 F.sum("key_days").alias("key_days"))
            .select("multiplier", "orders", "spend", "stockout_rows",
                    F.try_divide(F.col("stockout_rows") * 100.0, F.col("key_days")).alias("stockout_rate_pct")))


def policy_fill_rate(opening: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame,
                     multipliers=(0.3, 0.4, 0.5, 0.6), start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Share of recorded demand the reorder policy would have served, per reorder-point multiplier.

    The same single-pass replay as the sweep, also counting the units each
    day's stock could not serve; fill rate = served / demanded.
    """
    replayed = replay(policy_keys(opening, products, suppliers, list(multipliers)), sales, start, end)
    return (replayed.groupBy("multiplier")
            .agg(F.sum("units_demanded").cast("long").alias("units_demanded"),
                 F.sum("units_lost").cast("long").alias("units_lost"),
                 F.sum("stockout_rows").cast("long").alias("stockout_rows"))
            .select("multiplier", "units_demanded", (F.col("units_demanded") - F.col("units_lost")).alias("units_served"),
                    "units_lost",
                    F.try_divide((F.col("units_demanded") - F.col("units_lost")) * 100.0, F.col("units_demanded"))
                    .alias("fill_rate_pct"), "stockout_rows"))


REORDER_POLICY_BACKTEST_SQL = """
WITH RECURSIVE
k AS (SELECT o.product_id, o.warehouse_id, o.opening_units, p.supplier_id, p.reorder_point_units AS rp,
             CAST(greatest(p.base_demand_daily * p.supply_days_target, s.moq_units) AS BIGINT) AS units,
             greatest(1, s.lead_time_days) AS lead, p.unit_cost, s.volume_discount_threshold_units AS thr,
             CAST(CAST(s.volume_discount_pct AS VARCHAR) AS DECIMAL(18,6)) AS pct,
             (p.reorder_point_units IS NOT NULL AND s.lead_time_days IS NOT NULL
              AND s.moq_units IS NOT NULL AND p.base_demand_daily IS NOT NULL) AS can_order
      FROM (SELECT DISTINCT * FROM opening_stock) o LEFT JOIN products p USING (product_id)
           LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id),
d AS (SELECT product_id, warehouse_id, date, sum(units_sold) AS demand
      FROM (SELECT DISTINCT * FROM sales_records) WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
      GROUP BY ALL),
mv AS (SELECT k.product_id, k.warehouse_id, k.opening_units, k.rp, k.units, k.lead, k.can_order,
              CAST(g.date AS DATE) AS date, CAST(g.date::DATE - DATE '2023-01-01' AS INTEGER) AS i,
              CAST(coalesce(d.demand, 0) AS BIGINT) AS demand
       FROM k CROSS JOIN generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(date)
       LEFT JOIN d ON d.product_id = k.product_id AND d.warehouse_id = k.warehouse_id AND d.date = g.date::DATE),
sim AS (
  SELECT product_id, warehouse_id, i, date, stock, placed,
         CASE WHEN placed THEN units ELSE 0 END AS open_units,
         CASE WHEN placed THEN CAST(date + lead AS DATE) END AS arrival
  FROM (SELECT *, can_order AND greatest(0, opening_units - demand) <= rp AS placed,
               CAST(greatest(0, opening_units - demand) AS BIGINT) AS stock
        FROM mv WHERE i = 0)
  UNION ALL
  SELECT product_id, warehouse_id, i, date, stock, placed,
         CASE WHEN placed THEN units WHEN still_open THEN prev_open ELSE 0 END,
         CASE WHEN placed THEN CAST(date + lead AS DATE) WHEN still_open THEN prev_arrival END
  FROM (SELECT m.*, l.open_units AS prev_open, l.arrival AS prev_arrival, s.stock, s.still_open,
               m.can_order AND s.stock <= m.rp AND NOT s.still_open AS placed
        FROM sim l JOIN mv m ON m.product_id = l.product_id AND m.warehouse_id = l.warehouse_id AND m.i = l.i + 1,
        LATERAL (SELECT CAST(greatest(0, l.stock + CASE WHEN l.arrival IS NOT NULL AND l.arrival <= m.date
                                                        THEN l.open_units ELSE 0 END - m.demand) AS BIGINT) AS stock,
                        (l.arrival IS NOT NULL AND l.arrival > m.date) AS still_open) s))
SELECT sim.product_id, sim.warehouse_id, k.supplier_id, sim.date AS order_date, sim.arrival AS arrival_date,
       k.units AS units_ordered, k.units >= k.thr AS volume_discount_applied,
       CAST(round_even(k.units * k.unit_cost * CASE WHEN k.units >= k.thr THEN 1 - k.pct ELSE 1 END, 2)
            AS DECIMAL(18,2)) AS total_cost
FROM sim JOIN k USING (product_id, warehouse_id)
WHERE sim.placed
"""
