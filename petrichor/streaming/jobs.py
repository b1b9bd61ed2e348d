"""Streaming ingest, running reports and continuous encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petrichor.functions.flags import yes_no_flag
from petrichor.functions.missing import is_missing
from petrichor.operators.upsert import read_current, replace_months, upsert_by_month


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (oldest first), as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _overwrite_each_batch(path: str, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(path)
    return write


# --- observations ------------------------------------------------------------

def ingest_observations(stream: DataFrame, table: str, checkpoint: str, key: str = "obs_id",
                        once: bool = True) -> StreamingQuery:
    """Append each distinct record once; re-sends are dropped however late they come.

    The set of seen keys is the streaming state (RocksDB-backed), with no
    lateness limit, so it grows with the number of distinct records.
    """
    deduped = stream.dropDuplicates([key])
    return _start(deduped.writeStream.format("parquet").option("path", table).outputMode("append"),
                  checkpoint, once)


def missing_report_stream(stream: DataFrame, table: str, checkpoint: str, key: str = "obs_id",
                          once: bool = True) -> StreamingQuery:
    """A running per-column missing report over distinct records, rewritten after every batch."""
    fields = stream.schema.fields
    deduped = stream.dropDuplicates([key])
    agg = deduped.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(is_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])

    def shape(batch: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("missing"))
                          for i, f in enumerate(fields)])
        return batch.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("p")).select(
            "p.column", "rows", "p.missing", F.try_divide(F.col("p.missing"), F.col("rows")).cast("double").alias("fraction"))

    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(table, shape))
    return _start(writer, checkpoint, once)


def daily_rain_stream(stream: DataFrame, table: str, checkpoint: str, late_days: int = 14,
                      once: bool = True) -> StreamingQuery:
    """Keep the latest delivery per station and day, and the daily table made from them.

    Rows ingested more than ``late_days`` days after their day ended are ignored, and no others. Each
    micro-batch is merged into the stored current rows and renews the daily table for the months it
    touches. Merging a batch again changes nothing, so a restart neither loses nor repeats rows.
    """
    cutoff = F.timestamp_seconds((F.unix_date("Date") + F.lit(late_days + 1)) * F.lit(86400))
    kept = stream.where(F.col("ingested_at") <= cutoff).select(
        "obs_id", "station_id", "Date", "ingested_at", "Location", "Rainfall", "RainToday")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = upsert_by_month(spark, batch, f"{table}/current", ["station_id", "Date"], ["ingested_at", "obs_id"])
        if months:
            current = read_current(spark, f"{table}/current", batch.schema, months)
            replace_months(spark, rain_per_day(current), f"{table}/daily", "Date")

    return _start(kept.writeStream.foreachBatch(merge), checkpoint, once)


def rain_per_day(current: DataFrame) -> DataFrame:
    """Per place and day: stations, mean rainfall and the share of 'yes' rain flags."""
    rain = F.when(~F.isnan("Rainfall"), F.col("Rainfall"))
    flag = yes_no_flag(F.col("RainToday"))
    return current.groupBy("Location", "Date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg(rain).alias("rainfall_mean"),
        F.avg(flag.cast("double")).alias("rain_share"))


def daily_rain(spark: SparkSession, table: str) -> DataFrame:
    """The daily table that ``daily_rain_stream`` keeps."""
    return read_current(spark, f"{table}/daily", "Location string, Date date, stations bigint, rainfall_mean double, rain_share double")


# --- scored rows -------------------------------------------------------------

def run_metrics_stream(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running confusion counts per model run and split over distinct scored rows."""
    forest = F.col("run_id").startswith("rfc")
    value = F.when(forest, F.col("score")).otherwise(F.col("logit"))
    pred = F.when(forest, (F.col("score") > 0.5).cast("int")).otherwise((F.col("logit") > 0).cast("int"))
    deduped = stream.dropDuplicates(["score_id"])
    usable = deduped.where(F.col("label").isin(0, 1) & value.isNotNull() & ~F.isnan(value)).withColumn("_p", pred)
    y, p = F.col("label"), F.col("_p")
    agg = usable.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"), F.count_if((p == 0) & (y == 0)).alias("tn"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(table))
    return _start(writer, checkpoint, once)


# --- sentences ---------------------------------------------------------------

def sentence_encoding_stream(stream: DataFrame, encode, table: str, checkpoint: str,
                             once: bool = True) -> StreamingQuery:
    """Encode each distinct sentence once as it arrives; append to a table partitioned by split.

    ``encode`` maps a DataFrame of usable sentences to its encoded rows.
    """
    deduped = stream.dropDuplicates(["sentence_id"])
    usable = deduped.where(F.col("sentence").isNotNull() & F.col("label").isin(0, 1))
    encoded = encode(usable)
    writer = encoded.writeStream.format("parquet").option("path", table).partitionBy("split").outputMode("append")
    return _start(writer, checkpoint, once)
