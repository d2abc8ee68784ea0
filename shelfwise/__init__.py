"""shelfwise: inventory and procurement analytics as Spark DataFrame operators.

Operators live in ``shelfwise.operators`` (DataFrame in, DataFrame out),
readers and writers in ``shelfwise.sources``, column helpers and demand
calendars in ``shelfwise.functions``, multi-table reports and runnable jobs in
``shelfwise.plans`` and Structured Streaming jobs in ``shelfwise.streaming``.
"""

__version__ = "0.1.0"
