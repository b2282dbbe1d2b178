"""Readers and writers: Parquet tables, CSV and TSV files, JDBC and routed appends."""

from tripscope.sources.files import (
    read_header_csv,
    read_multiline_csv,
    read_review_tsv,
    read_tagged_files,
    write_bulk_tsv,
    write_report_csv,
)
from tripscope.sources.jdbc import read_jdbc, write_jdbc
from tripscope.sources.tables import read_table, require_columns

__all__ = [
    "read_header_csv",
    "read_jdbc",
    "read_multiline_csv",
    "read_review_tsv",
    "read_table",
    "read_tagged_files",
    "require_columns",
    "write_bulk_tsv",
    "write_jdbc",
    "write_report_csv",
]
