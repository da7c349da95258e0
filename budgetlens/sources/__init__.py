"""Inputs: the ledger and directory tables, and landed spreadsheet workbooks."""

from budgetlens.sources.tables import (
    LEDGER_SCHEMA, DIRECTORY_SCHEMA, LANDED_SCHEMA,
    read_ledger, read_directory, read_landed, conform,
)

__all__ = ["LEDGER_SCHEMA", "DIRECTORY_SCHEMA", "LANDED_SCHEMA",
           "read_ledger", "read_directory", "read_landed", "conform"]
