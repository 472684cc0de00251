"""Streaming versions of the enrichment, minute counts, minute table and task
times. The ``stream_*`` functions taking ``(spark, tables_dir)`` run a stream
over a landed table until it is drained (``availableNow``) and return the
final result read back from the sink. Output and checkpoint lie in ``work``: a
call with the same folder goes on where the last one stopped, and without it
each call starts anew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators import enrich, history
from rainline.operators.joins import checked_broadcast
from rainline.plans.incremental import MINUTE_COLUMNS, MINUTE_SCHEMA, merge_weather_minutes
from rainline.plans.inputs import written
from rainline.plans.stored import read_stored
from rainline.session import configure, scratch_dir
from rainline.sources.tables import read_table, table_path
from rainline.sources.trips import parse_trip_lines
from rainline.sources.weather import read_weather

DEFAULT_LATENESS = "31 days"
#: Batches that the files of a table are dealt over, at most. Every batch opens all of the state
#: and may emit a changed group anew, so with a file a batch the work would grow with the square of the files.
MOST_BATCHES = 4


def stream_table(spark: SparkSession, tables_dir: str, name: str, batches: int = MOST_BATCHES) -> DataFrame:
    """A named table of ``tables_dir``, one file or a folder of part files, read as a stream of files.

    The files present now are read in ``batches`` batches or fewer, each with as many files.
    """
    path, table = table_path(tables_dir, name), read_table(spark, tables_dir, name)
    stream = (spark.readStream.schema(table.schema)
              .option("maxFilesPerTrigger", max(1, -(-len(table.inputFiles()) // batches))))
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(hadoop_path).isDirectory()


def batch_writer(sink: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{sink}/batch_id={batch_id}")
    return write


def run_until_drained(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted version of each key in a changelog of batches."""
    last = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return changes.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def trips_per_minute_stream(trips: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One-minute tumbling windows of pickup time; late rows update their window
    until the watermark passes it, and state older than ``lateness`` is dropped."""
    ts = F.col("pickup_datetime").cast("timestamp")
    return (trips.filter(F.col("pickup_datetime").isNotNull()).withColumn("_ts", ts)
            .withWatermark("_ts", lateness).groupBy(F.window("_ts", "1 minute"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("window.end").cast("timestamp_ntz").alias("window_end"), "trips"))


def stream_trips_per_minute(spark: SparkSession, tables_dir: str, lateness: str = DEFAULT_LATENESS,
                            work: str | None = None) -> DataFrame:
    configure(spark)
    work = work or scratch_dir(spark, "stream-trips-per-minute")
    counts = trips_per_minute_stream(stream_table(spark, tables_dir, "taxi_trips"), lateness)
    run_until_drained(counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/changes")),
                      f"{work}/checkpoint")
    changes = spark.read.parquet(f"{work}/changes")
    return latest_per_key(changes, ["window_start"], ["window_end", "trips"])


def stream_task_times(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per-task phase times kept in streaming state across micro-batches."""
    configure(spark)
    work = work or scratch_dir(spark, "stream-task-times")
    lines = stream_table(spark, tables_dir, "history_lines").select("job_id", "line_no", "line")
    tasks = history.task_times(history.history_events(lines))
    run_until_drained(tasks.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/changes")),
                      f"{work}/checkpoint")
    changes = spark.read.parquet(f"{work}/changes")
    return latest_per_key(changes, ["job_id", "task_id", "kind"], ["start_s", "shuffle_s", "sort_s", "finish_s"])


def stream_weather_minutes(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Upsert each micro-batch of weather lines into the stored minute table."""
    configure(spark)
    work = work or scratch_dir(spark, "stream-weather-minutes")
    table, rejects = f"{work}/minutes", f"{work}/rejects"
    lines = (stream_table(spark, tables_dir, "weather_lines")
             .select("source_file", "line_no", F.col("line").alias("raw")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_weather_minutes(batch.sparkSession, batch, table, f"{rejects}/batch_id={batch_id}")

    run_until_drained(lines.writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return read_stored(spark, table, MINUTE_SCHEMA).select(*MINUTE_COLUMNS)


def stream_enrich_trips(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Enrich trip lines as they land, against a weather minute table fixed
    before the stream starts; rejects go to a quarantine sink."""
    configure(spark)
    work = work or scratch_dir(spark, "stream-enrich-trips")
    weather = read_table(spark, tables_dir, "weather_lines").select("source_file", "line_no", F.col("line").alias("raw"))
    minutes, _ = checked_broadcast(written(enrich.minute_table(read_weather(weather))))
    lines = (stream_table(spark, tables_dir, "trip_lines")
             .select("source_file", "line_no", F.col("line").alias("raw")))

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trip_lines(batch).persist()
        (parsed.filter(F.col("reject_reason").isNotNull())
         .select("source_file", "line_no", "raw", F.col("reject_reason").alias("reason"))
         .write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}"))
        trips = parsed.filter(F.col("reject_reason").isNull()).select("source_file", "line_no", "raw",
                                                                      "pickup_datetime")
        (enrich.enrich_by_minute(trips, minutes)
         .write.mode("overwrite").parquet(f"{work}/enriched/batch_id={batch_id}"))
        parsed.unpersist()

    run_until_drained(lines.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/enriched").select("source_file", "line_no", "raw", "pickup_datetime",
                                                          "rain", "matched")
