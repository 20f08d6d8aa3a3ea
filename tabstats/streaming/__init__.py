"""The film analyses kept current while TSV export files keep arriving."""

from tabstats.streaming.corrected_reports import start_corrected_reports_stream

__all__ = [
    "start_corrected_reports_stream",
]
