"""Film reports that stay right while export files are delivered again, corrected or cut short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabstats.plans.corrections import counting_files, cut_short, export_of, line_sums
from tabstats.plans.film_jobs import film_report_rows, film_report_totals
from tabstats.sources import hadoop_fs
from tabstats.sources.reports import commit_new_folder
from tabstats.sources.text_files import file_lines
from tabstats.streaming.film_stream import ANY_AGE, Publisher, read_file_stream, start_stream

#: Tables of a batch: its files, the sums of their lines, each file's report totals, and files found to be cut short.
FILES, SUMS, TOTALS, CUT = "files", "sums", "totals", "cut"


class _Deliveries:
    """What is known of all files so far, in one folder for each batch that appears only when complete."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, spark: SparkSession, table: str, batches: list[str] | None = None) -> DataFrame:
        batches = batches or [name for name in hadoop_fs.list_names(spark, self.folder) if name.startswith("batch=")]
        return spark.read.parquet(*(f"{self.folder}/{batch}/{table}" for batch in sorted(batches)))

    def _of_same_exports(self, spark: SparkSession, files: DataFrame) -> list[str]:
        """The earlier batches that hold deliveries of the exports in ``files``; only these are read again."""
        if not any(name.startswith("batch=") for name in hadoop_fs.list_names(spark, self.folder)):
            return []
        exports = files.select(export_of("file_name").alias("export")).distinct()
        known = self.read(spark, FILES).withColumn("export", export_of("file_name"))
        return [r.batch for r in known.join(exports, "export", "left_semi").select("batch").distinct().collect()]

    def add(self, files: DataFrame, batch_id: int) -> None:
        spark, batch = files.sparkSession, f"batch={batch_id:012d}"
        if hadoop_fs.exists(spark, f"{self.folder}/{batch}"):
            return

        def write(staging: str) -> None:
            lines = file_lines(files)
            line_sums(lines).write.parquet(f"{staging}/{SUMS}")
            film_report_totals(lines, "file_name").write.parquet(f"{staging}/{TOTALS}")
            sums = spark.read.parquet(f"{staging}/{SUMS}")
            sums.where("is_end").select("file_name", "loaded_at", F.lit(batch).alias("batch")).write.parquet(f"{staging}/{FILES}")
            new = spark.read.parquet(f"{staging}/{FILES}")
            if earlier := self._of_same_exports(spark, new):
                exports = new.select(export_of("file_name").alias("export")).distinct()
                sums = sums.unionByName(self.read(spark, SUMS, earlier).join(exports, "export", "left_semi"))
            cut_short(sums).write.parquet(f"{staging}/{CUT}")

        commit_new_folder(spark, f"{self.folder}/{batch}", write)

    def reports(self, spark: SparkSession) -> DataFrame:
        """The reports over the files that count now, from the totals of each file."""
        counting = counting_files(self.read(spark, FILES), self.read(spark, CUT))
        totals = self.read(spark, TOTALS).join(counting, "file_name", "left_semi").groupBy("grp", "key")
        return film_report_rows(totals.agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def start_corrected_reports_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Keep the five film reports current where files ``X_r01.tsv`` and so on replace ``X.tsv``.

    Of an export's deliveries the last one counts, by landing time and then by name, unless it is
    cut short (see ``tabstats.plans.corrections``). What was only in a replaced file is gone
    from the next reports. After every batch ``(report, key, value)`` is published as a snapshot
    and as text. A batch that is repeated after a stop finds its files known. The result
    doesn't depend on how files are spread over batches. A refresh reads each file's
    totals, and lines' hash sums only of exports that landed again.
    """
    output = hadoop_fs.absolute(output).rstrip("/")
    deliveries = _Deliveries(f"{output}/deliveries")
    publish = Publisher(output, lambda batch: deliveries.reports(batch.sparkSession), reports=True)

    def refresh(files: DataFrame, batch_id: int) -> None:
        deliveries.add(files, batch_id)
        publish(files, batch_id)

    files = read_file_stream(spark, landing, max_files_per_trigger, max_file_age)
    return start_stream(files, "corrected_reports", checkpoint, lambda w: w.foreachBatch(refresh).start(), "append", available_now, processing_time)
