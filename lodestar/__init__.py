"""lodestar: analytics jobs for sensor feeds, ad logs, sports records, clinical
reports, gem listings and books, written as Spark DataFrame plans.

Operators are plain functions from DataFrame to DataFrame so they compose with
``DataFrame.transform``; the ``plans`` package binds them to named tables.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
