"""growthkit: product-growth analytics on Apache Spark.

Funnels, retention, experiments, feature adoption, revenue and KPI datasets
computed as DataFrame functions over tables of accounts, sessions, events and
plan changes, plus the jobs that load, clean, derive and export those tables.
"""

__version__ = "0.1.0"
