"""Marketplace order analytics on Spark.

Loads landing CSV files into all-string raw tables, gates them on declarative
quality rules, types and deduplicates them into staging models, and builds an
order fact with customer, product and seller dimensions plus the reports that
read them. Everything is expressed as DataFrame operations so that Catalyst
plans the joins, aggregations and shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
