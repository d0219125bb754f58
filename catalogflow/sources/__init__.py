"""Readers for landed CSV files and catalog tables, plus ingestion reports."""
