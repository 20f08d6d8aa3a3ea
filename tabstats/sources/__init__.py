"""Readers and writers: folders of TSV and CSV files, key/value reports, tables."""

from tabstats.sources.csv_files import scan_csv, scan_csv_records, write_tsv_files
from tabstats.sources.tables import read_table, save_table

__all__ = [
    "read_table",
    "save_table",
    "scan_csv",
    "scan_csv_records",
    "write_tsv_files",
]
