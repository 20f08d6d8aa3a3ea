"""One master record per film from everything delivered about it.

CSV records and export lines describe the same films, with gaps, repeats and other
spellings. Rows are one film if title, year and director agree whatever their case; each
column of its record is then the value that most of the film's rows give.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstats.operators.cleaning import drop_header, with_fields
from tabstats.plans.conversion import CATALOGUE_WIDTH, parse_csv_records
from tabstats.plans.film_jobs import FILM_FIELDS, TOTAL_RUNTIME
from tabstats.plans.line_views import NUMERIC_FIELDS, film_columns

TEXT_FIELDS = [name for name in FILM_FIELDS if name not in (*NUMERIC_FIELDS, "year")]
#: The characters up to the space, which padding may consist of.
PADDING = "".join(map(chr, range(0x21)))


def unquoted(field: Column) -> Column:
    """A field without the double quotes that wrap it; doubled ones inside become one."""
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    wrapped = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    return F.when(wrapped, inner).otherwise(field)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _composed(texts: pa.Array) -> pa.Array:
    """Each text in Unicode's composed form (NFC), for which Spark has no function."""
    distinct = texts.values.dictionary_encode()
    composed = pa.array([unicodedata.normalize("NFC", text) for text in distinct.dictionary.to_pylist()], pa.string())
    return pa.ListArray.from_arrays(texts.offsets, composed.take(distinct.indices))


def delivered_films(records: DataFrame, lines: DataFrame) -> DataFrame:
    """The 15 catalogue columns of all CSV records with 15 cells and of all export lines but headers.

    Text is trimmed and composed; null where nothing is left.
    """
    cells = parse_csv_records(records.where("record_no != 0")).where(F.col("n_cells") == CATALOGUE_WIDTH)
    exported = with_fields(drop_header(lines, [TOTAL_RUNTIME.header_token])).select(F.transform("fields", unquoted).alias("cells"))
    films = cells.select("cells").unionByName(exported).select(*film_columns("cells"))
    texts = films.withColumn("texts", _composed(F.array(*(F.trim(name, F.lit(PADDING)) for name in TEXT_FIELDS))))
    own = {name: F.nullif(F.col("texts")[i], F.lit("")) for i, name in enumerate(TEXT_FIELDS)}
    return texts.select(*(own.get(name, F.col(name)).alias(name) for name in FILM_FIELDS))


def film_master_records(records: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per film: the 15 catalogue columns and ``n_rows``, the rows that describe it.

    Each column has the film's commonest value, the smallest one of equally common ones, and is null
    only if no row has a value. Rows without title, year or director are left out. Tasks
    count values before the shuffle, so a film with very many rows moves only its distinct values.
    """
    films = delivered_films(records, lines).where("title IS NOT NULL AND year IS NOT NULL AND director IS NOT NULL")
    commonest = [F.mode(name, deterministic=True).alias(name) for name in FILM_FIELDS]
    same = [F.lower("title").alias("same_title"), F.col("year").alias("same_year"), F.lower("director").alias("same_director")]
    return films.groupBy(*same).agg(*commonest, F.count(F.lit(1)).alias("n_rows")).select(*FILM_FIELDS, "n_rows")
