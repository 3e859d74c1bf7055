"""Retail sales warehouse built on Spark DataFrames.

Landed order lines are typed and deduplicated into a staging table, modelled as a
star schema (one sales fact, five dimensions), and summarised into marts, dashboard
queries, per-request reports and data-quality checks. Every job is a DataFrame
transformation, so the same code runs on a laptop or on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
