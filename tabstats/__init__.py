"""tabstats: film-catalogue analytics over messy delimited text, on Spark.

The package reads TSV export files and quoted CSV records at scale, cleans
them per analysis (header, width, key and number rules), aggregates them with
Spark's built-in operators and writes sorted key/value reports.

Layout:

* ``functions``  column expressions (field splitting, number parsing, CSV cells)
* ``sources``    readers and writers (text folders, CSV folders, reports, tables)
* ``operators``  generic DataFrame operators (filters, aggregates, numbering)
* ``plans``      the film analyses composed from the operators
* ``streaming``  the same analyses kept current while files arrive
* ``catalog``    one entry point per analysis over a folder of Parquet tables
* ``jobs``       command-line entry: ``<job> <input> <output>``
"""

__version__ = "0.1.0"
