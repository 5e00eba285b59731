"""Readers for the utility's inputs: Parquet tables, CSV sheets and Excel workbooks."""
