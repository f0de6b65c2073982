"""Catalog-registered Parquet tables with idempotent writes that are safe to retry."""
