"""Ingest household questionnaires, and vehicles, as streams.

Questionnaire files land in a folder as fieldwork goes on.  The
streaming jobs read them with the table's explicit schema:

* ``upsert_household_stream`` keeps one current row per household: each
  micro-batch is merged into a keyed table where the latest
  ``submitted_at`` wins, so late files with older answers never replace
  newer ones and a replayed batch changes nothing.
* ``daily_response_stream`` counts questionnaires and households per UTC
  submission day and region.  Each micro-batch writes its partial counts per
  (day, region, household) under its batch id; a replayed batch overwrites
  its own partials, so nothing is counted twice.  Late rows count in their
  own day however old they are, so no watermark drops them.

* ``join_fact_streams`` joins arriving households and arriving vehicles,
  whichever comes first.

All keep their progress in a checkpoint folder, so a restarted job resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltsurvey.operators.decode import Lookup, decode_columns
from voltsurvey.operators.merge import KeyedTable
from voltsurvey.sources.tables import SURVEY_HOUSEHOLDS, SURVEY_VEHICLES

MICROS_PER_DAY = 86_400_000_000


def household_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of household answers."""
    return table_stream(spark, path, SURVEY_HOUSEHOLDS, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one file, or of a folder that files arrive in.

    The name goes in as a pattern that only it matches, because Spark's
    stream source takes a plain path for a folder.
    """
    folder, _, name = path.rpartition("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}}}")


def utc_day(ts: str = "submitted_at"):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def household_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, SURVEY_HOUSEHOLDS, ["sampno"], order="submitted_at")


def upsert_household_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Merge each micro-batch into the keyed household table at ``table``."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        household_table(batch.sparkSession, table).merge(batch).tidy()

    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def current_households(spark: SparkSession, table: str) -> DataFrame:
    return household_table(spark, table).read()


def vehicle_pairs(spark: SparkSession, table: str) -> KeyedTable:
    """Each vehicle with the latest answers of its household."""
    columns = [*SURVEY_HOUSEHOLDS, *[f for f in SURVEY_VEHICLES if f.name != "sampno"]]
    return KeyedTable(spark, table, StructType(columns), ["vehicle_num"], order="submitted_at")


def join_fact_streams(households: DataFrame, vehicles: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Join both streams on ``sampno`` into the table of ``vehicle_pairs``.

    A vehicle meets every questionnaire of its household, before or after it,
    and the latest one stays in the table.  As either may have to wait for the
    other however long, Spark's state keeps every row that has arrived: about
    the size of both inputs, spread over the shuffle partitions.  Large inputs
    call for the RocksDB state store, which keeps it on disk.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        vehicle_pairs(batch.sparkSession, table).merge(batch).tidy()

    return _run(households.join(vehicles, "sampno").writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def daily_response_stream(stream: DataFrame, region_lookup: Lookup, partials: str, checkpoint: str,
                          available_now: bool = True):
    """Write per-batch partial counts per (day, decoded region, household)."""
    decoded = decode_columns(stream.select("sampno", "submitted_at", "region"), region_lookup, "unspecified")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_day().alias("day"), "region", "sampno").agg(
            F.count(F.lit(1)).alias("submissions"))
        counts.write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")

    return _run(decoded.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def daily_response_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Combine the partial counts: submissions and distinct households."""
    per_household = spark.read.parquet(partials).groupBy("day", "region", "sampno").agg(
        F.sum("submissions").alias("submissions"))
    return per_household.groupBy("day", "region").agg(
        F.sum("submissions").cast("long").alias("submissions"), F.count(F.lit(1)).alias("households"))


# ---------------------------------------------------------------- reference SQL

def _daily_sql() -> str:
    from voltsurvey.plans.codebook import CLEAN_CODEBOOK_CTE
    from voltsurvey.plans.decoding import CODE_LABELS_CTE
    from voltsurvey.sql import with_ctes

    return with_ctes(CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, """
SELECT CAST(h.submitted_at AS DATE) AS day,
       CASE WHEN h.region IS NULL THEN NULL ELSE coalesce(l.label, 'unspecified') END AS region,
       count(*) AS submissions, count(DISTINCT h.sampno) AS households
FROM survey_households h
LEFT JOIN code_labels l ON l.source = 'survey_res_main' AND l.var_name = 'region' AND l.value = h.region
GROUP BY 1, 2""")


HOUSEHOLD_STREAM_UPSERT_SQL = """
SELECT * FROM survey_households
QUALIFY row_number() OVER (PARTITION BY sampno ORDER BY submitted_at DESC) = 1"""
DAILY_RESPONSE_COUNTS_SQL = _daily_sql()
