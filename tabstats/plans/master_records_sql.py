"""What the master records of films return, as DuckDB SQL."""

from tabstats.plans.conversion_sql import PARSE_CSV_RECORDS_SQL
from tabstats.plans.film_jobs import FILM_FIELDS
from tabstats.plans.film_jobs_sql import number_sql
from tabstats.plans.master_records import TEXT_FIELDS


def _column(position: int, name: str) -> str:
    cell = f"f[{position + 1}]"
    if name == "year":
        return f"TRY_CAST(regexp_extract({cell}, '^[\\x00-\\x20]*([0-9]+)[\\x00-\\x20]*$', 1) AS INTEGER) AS year"
    if name in TEXT_FIELDS:
        return f"nullif(nfc_normalize(regexp_replace({cell}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '') AS {name}"
    return f"{number_sql(cell)} AS {name}"


def _commonest(name: str) -> str:
    order = f"encode({name})" if name in TEXT_FIELDS else name
    return f"""{name}_of AS (SELECT k, {name} FROM kept WHERE {name} IS NOT NULL GROUP BY k, {name}
QUALIFY row_number() OVER (PARTITION BY k ORDER BY COUNT(*) DESC, {order}) = 1)"""


FILM_MASTER_RECORDS_SQL = f"""WITH cells AS (
  SELECT cells AS f FROM ({PARSE_CSV_RECORDS_SQL}) WHERE record_no <> 0 AND n_cells = 15
  UNION ALL
  SELECT list_transform(string_split(line, chr(9)), lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)
  FROM film_exports WHERE NOT (line_offset = 0 AND contains(line, 'runtime'))
),
films AS (SELECT {", ".join(_column(i, name) for i, name in enumerate(FILM_FIELDS))} FROM cells),
kept AS (SELECT *, (lower(title), year, lower(director)) AS k FROM films WHERE title IS NOT NULL AND year IS NOT NULL AND director IS NOT NULL),
{", ".join(map(_commonest, FILM_FIELDS))}
SELECT {", ".join(FILM_FIELDS)}, n_rows FROM (SELECT k, COUNT(*) AS n_rows FROM kept GROUP BY k)
{" ".join(f"LEFT JOIN {name}_of USING (k)" for name in FILM_FIELDS)}"""
