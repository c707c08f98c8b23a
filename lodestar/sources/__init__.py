"""Batch readers: Parquet tables, delimited and fixed-width text, workbooks, JDBC."""
