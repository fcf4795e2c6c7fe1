"""Ledger readers for Parquet, CSV, workbooks, warehouse tables and the live feed."""
