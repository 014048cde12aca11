"""Stream the service's response log and publish each fetch run once it is complete.

A run asks for a batch of areas and counts only if every one of them got a valid
answer. Its answers arrive over several micro-batches, late, out of order or
twice, so those of incomplete runs wait in a table. With the last missing answer
the whole run is released and marked as accepted, and what comes later for it is
released at once; a run that never completes releases nothing.

Released rows are merged into a table of snapshot days: for each day and area
the row of the latest-started run stays. A day's new version counts from its
entry in a log on, so the result depends neither on how the log was cut into
batches nor on stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators import keep_rows
from cumulus.schemas import API_RESPONSES_SCHEMA, FIELD_TO_COLUMN, MEASURE_FIELDS, RAW_SCHEMA
from cumulus.sinks.tables import path_exists
from cumulus.sinks.versions import BATCH, append_batch, current_rows, write_batch
from cumulus.sources.api_log import RUN_ORDER, newest_candidates, parse_payloads

ROW_SCHEMA = T.StructType([*RAW_SCHEMA.fields, *(
    T.StructField(c, T.TimestampType() if c.endswith("_at") else T.LongType()) for c in RUN_ORDER)])
# Decimals and microseconds survive as text while a row waits.
_WAITING = T.StructType([T.StructField(f.name, T.StringType()) for f in ROW_SCHEMA])


class ResponsePaths:
    """Folders of one ingestion: snapshot rows by day, the log of their versions, waiting answers and accepted runs."""

    def __init__(self, root: str):
        self.waiting = f"{root.rstrip('/')}/waiting_answers"
        self.accepted = f"{root.rstrip('/')}/accepted_runs"
        self.rows = f"{root.rstrip('/')}/snapshot_rows"
        self.days = f"{root.rstrip('/')}/snapshot_days"


def valid_answers(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid responses with the place of their area among those that the run ``wanted``, and their snapshot row as text.

    The place is 0 for an area that the run didn't ask for.
    ``runs`` are the fetch runs with their ``snapshot_date``; it is read anew for each micro-batch.
    """
    valid = keep_rows(parse_payloads(responses).select(
        "run_id", "requested_key", "requested_at", "response_id", "p", "valid"), "valid")
    known = runs.select("run_id", "snapshot_date", "started_at", F.array_distinct("requested_keys").alias("requested_keys"))
    joined = valid.join(known, "run_id")
    values = {"country": F.col("p.country"), **{FIELD_TO_COLUMN[f]: F.col(f"p.{f}") for f in MEASURE_FIELDS},
              "started_at": F.unix_micros("started_at"), "requested_at": F.unix_micros("requested_at")}
    row = F.struct(*(values.get(c, F.col(c)).cast("string").alias(c) for c in ROW_SCHEMA.names))
    return joined.select("run_id", F.array_position("requested_keys", F.col("requested_key")).alias("place"),
                         F.size("requested_keys").cast("long").alias("wanted"), F.to_json(row).alias("row"))


def release(answers: DataFrame, batch_id: int, paths: ResponsePaths) -> DataFrame:
    """The rows of all runs in ``answers`` that are complete by now; the answers of the others wait for later batches.

    Only what earlier batches left counts, so a repeated batch releases the same.
    """
    runs = answers.select("run_id").distinct()
    waited = _earlier(answers, paths.waiting, batch_id).join(runs, "run_id", "left_semi")
    known = answers.unionByName(waited)
    asked_for = F.collect_set(F.when(F.col("place") > 0, F.col("place")))
    complete = write_batch(known.groupBy("run_id").agg(F.size(asked_for).alias("answered"), F.max("wanted").alias("wanted"))
                           .where("answered = wanted").select("run_id"), paths.accepted, batch_id)
    accepted = complete.unionByName(_earlier(complete, paths.accepted, batch_id))
    write_batch(answers.join(accepted, "run_id", "left_anti"), paths.waiting, batch_id)
    return known.join(accepted, "run_id", "left_semi").select("row")


def _earlier(like: DataFrame, path: str, batch_id: int) -> DataFrame:
    """What the batches before this one wrote to a table with the columns of ``like``."""
    schema = T.StructType([*like.schema.fields, T.StructField(BATCH, T.LongType())])
    return like.sparkSession.read.schema(schema).parquet(path).where(F.col(BATCH) < batch_id).select(*like.columns) \
        if path_exists(like.sparkSession, path) else like.limit(0)


def _typed(released: DataFrame) -> DataFrame:
    row = F.from_json("row", _WAITING)
    typed = released.select(row.alias("r")).select("r.*")
    return typed.select(*(
        (F.timestamp_micros(F.col(f.name).cast("long")) if isinstance(f.dataType, T.TimestampType)
         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in ROW_SCHEMA))


def merge_rows(released: DataFrame, batch_id: int, paths: ResponsePaths) -> None:
    """Merges the released rows into their days and logs the days' new versions."""
    spark, new = released.sparkSession, _typed(released).persist()
    try:
        days = new.select("snapshot_date").distinct().persist()
        if days.isEmpty():
            return
        stored = snapshot_versions(spark, paths, before=batch_id).join(days, "snapshot_date", "left_semi")
        append_batch(newest_candidates(new.unionByName(stored)), paths.rows, batch_id)
        append_batch(days, paths.days, batch_id)
        days.unpersist()
    finally:
        new.unpersist()


def ingest_answers(answers: DataFrame, batch_id: int, paths: ResponsePaths) -> None:
    """Publishes the runs that a batch of valid answers completes."""
    answers = answers.persist()
    try:
        merge_rows(release(answers, batch_id, paths), batch_id, paths)
    finally:
        answers.unpersist()


def snapshot_versions(spark: SparkSession, paths: ResponsePaths, before: int | None = None) -> DataFrame:
    """The published rows with the order of their runs, as of now or as they were before a batch."""
    return current_rows(spark, paths.rows, paths.days, "snapshot_date", BATCH, ROW_SCHEMA, before)


def published_rows(spark: SparkSession, paths: ResponsePaths) -> DataFrame:
    """The raw snapshot rows of all runs accepted so far; none before the first."""
    return snapshot_versions(spark, paths).select(*RAW_SCHEMA.names)


def run_response_ingest(spark: SparkSession, source: str, runs: DataFrame, paths: ResponsePaths, checkpoint: str,
                        files_per_batch: int = 20) -> None:
    """Ingests all log files in ``source`` that no earlier run with this ``checkpoint`` has; raises if a batch fails."""
    log = spark.readStream.schema(API_RESPONSES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = valid_answers(log, runs).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .foreachBatch(lambda df, batch_id: ingest_answers(df, batch_id, paths)).start()
    query.awaitTermination()
