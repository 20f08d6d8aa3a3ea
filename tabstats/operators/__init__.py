"""Generic DataFrame operators: row filters, aggregates, ordering and numbering."""

from tabstats.operators.aggregates import (
    count_by,
    global_mean,
    global_sum,
    label_metric,
    mean_by,
    mean_by_min_count,
    sort_by_key,
)
from tabstats.operators.cleaning import (
    drop_header,
    filter_exact_width,
    filter_in,
    filter_min_width,
    filter_non_empty,
    filter_numeric,
    project_fields,
    with_fields,
)
from tabstats.operators.numbering import with_row_numbers

__all__ = [
    "count_by",
    "drop_header",
    "filter_exact_width",
    "filter_in",
    "filter_min_width",
    "filter_non_empty",
    "filter_numeric",
    "global_mean",
    "global_sum",
    "label_metric",
    "mean_by",
    "mean_by_min_count",
    "project_fields",
    "sort_by_key",
    "with_fields",
    "with_row_numbers",
]
