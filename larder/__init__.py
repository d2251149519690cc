"""larder: sales marts for an online bakery shop, built as Spark DataFrame jobs.

Raw customers, products, orders and order lines become typed staging
relations, two shared intermediates (completed lines and customer history)
and four marts (revenue per order, customer lifetime facts, customer and
product dimensions), plus data-quality checks, history tables, incremental
refreshes and streaming upserts. Every transformation is a function from
DataFrames to a DataFrame; only sinks and quality gates run Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
