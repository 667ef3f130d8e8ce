"""Player and revenue analytics for a mobile game, written as Spark DataFrame jobs.

Layout:

* ``sources``   – typed readers for the raw tables, day-partitioned and versioned writers.
* ``functions`` – column expressions shared by the operators (normalisation, safe ratios,
  statistical tails, exact ranking at scale).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (KPIs, snapshots, inventory,
  experiments, features, models, ...).
* ``plans``     – ready-to-run jobs of ``(spark, root, **params)`` that read the tables under
  ``root`` and return a result DataFrame.
* ``streaming`` – Structured Streaming versions of the live dashboard counters.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
