"""Catalog operations and tabular analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   – reading catalog tables and conforming raw worksheet lines.
* ``functions`` – column expressions shared by many jobs (trimming, JSON fields,
  URL keys, title normalisation, title similarity).
* ``operators`` – DataFrame-in, DataFrame-out operators grouped by domain.
* ``plans``     – runnable jobs: load tables from a folder, run operators, write results.
* ``streaming`` – Structured Streaming monitors over the task status feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
