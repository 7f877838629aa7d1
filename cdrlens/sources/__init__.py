"""Readers of raw record lines, dimension tables and written result tables."""

from cdrlens.sources.cdr import (
    RAW_FIELDS,
    RAW_LINES_SCHEMA,
    read_cdr_files,
    split_cdr_lines,
)
from cdrlens.sources.tables import TableSet

__all__ = ["RAW_FIELDS", "RAW_LINES_SCHEMA", "read_cdr_files", "split_cdr_lines", "TableSet"]
