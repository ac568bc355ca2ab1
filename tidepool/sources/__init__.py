"""Readers, writers and keyed stores on plain files (Parquet, CSV, text)."""
