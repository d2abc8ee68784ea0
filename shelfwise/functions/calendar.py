"""Calendar demand factors as Spark expressions.

The default profiles describe an electronics distributor's year: a holiday
peak, a summer dip, a back-to-school lift for portable devices and flatter
seasonality for accessories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-of-year demand factors, January to December.
MONTH_FACTORS = (0.75, 0.80, 0.90, 0.95, 1.00, 0.85, 0.80, 1.10, 1.15, 1.05, 1.40, 1.30)
# Day-of-week demand factors, Monday to Sunday.
WEEKDAY_FACTORS = (1.05, 1.10, 1.08, 1.06, 0.95, 0.35, 0.30)
# Categories lifted x1.2 in August and September (back to school).
BOOSTED_CATEGORIES = ("laptops", "tablets", "laptop-bags")
BOOST_MONTHS = (8, 9)
BOOST = 1.2
# Categories whose seasonality is halved towards 0.9: 0.9 + (f - 0.9) x 0.5.
DAMPED_CATEGORIES = ("keyboards", "mice", "usb-c-cables")
DAMP_CENTER = 0.9
DAMP_WEIGHT = 0.5
# Yearly demand growth and the day it is measured from.
GROWTH = 0.30
TREND_ORIGIN = dt.date(2023, 1, 1)
# Share of an event's lift that fades linearly over its duration.
EVENT_DECAY = 0.3


def _array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def month_factor(date: Column, category: Column | None = None,
                 factors=MONTH_FACTORS) -> Column:
    """Seasonal factor of the date's month, adjusted for the (normalised) category."""
    f = F.element_at(_array(factors), F.month(date))
    if category is None:
        return f
    boosted = category.isin(*BOOSTED_CATEGORIES) & F.month(date).isin(*BOOST_MONTHS)
    damped = category.isin(*DAMPED_CATEGORIES)
    return (F.when(boosted, f * BOOST)
            .when(damped, F.lit(DAMP_CENTER) + (f - F.lit(DAMP_CENTER)) * DAMP_WEIGHT)
            .otherwise(f))


def weekday_factor(date: Column, factors=WEEKDAY_FACTORS) -> Column:
    """Day-of-week factor; ``weekday`` counts Monday as 0."""
    return F.element_at(_array(factors), F.weekday(date) + 1)


def trend_factor(date: Column, origin: dt.date = TREND_ORIGIN, growth: float = GROWTH) -> Column:
    """(1 + growth) ^ (days since origin / 365.25)."""
    return F.pow(F.lit(1.0 + growth), F.datediff(date, F.lit(origin)) / F.lit(365.25))


def day_range(start, end) -> Column:
    """The inclusive list of days from start to end."""
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))


def days_between(start: dt.date, end: dt.date) -> int:
    """How many days ``day_range`` lists."""
    return (end - start).days + 1
