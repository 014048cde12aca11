"""The JSON service's fetch logs: runs, logged responses and their payloads.

A fetch run asks the service for a list of areas, one request each. A run's
batch is accepted only when every requested area got a status-200 response
whose body is a JSON object carrying all 16 required fields, with every
measure a number (or a string holding one). Accepted runs become raw
snapshot rows; for each snapshot day and area the last accepted run wins.

Payloads are parsed twice by Spark's JSON reader, once with exact decimal
measures and once as text, so a measure that is present but not numeric is
told apart from one that is present with a JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions import utc_date
from cumulus.operators import keep_rows
from cumulus.operators.quality import missing_keys
from cumulus.operators.windows import latest_per_key
from cumulus.schemas import FIELD_TO_COLUMN, MEASURE_FIELDS, RAW_COLUMNS, RAW_DECIMAL, REQUIRED_FIELDS
from cumulus.sources.tables import read_table

EXACT_PAYLOAD = T.StructType(
    [T.StructField("country", T.StringType())]
    + [T.StructField(f, RAW_DECIMAL) for f in MEASURE_FIELDS])
#: Candidates for one day and area are ordered by these columns; the last one counts.
RUN_ORDER = ["started_at", "run_id", "requested_at", "response_id"]
TEXT_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in REQUIRED_FIELDS])


def fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    """The fetch runs with their snapshot day (UTC date of the start)."""
    return read_table(spark, root, "fetch_runs").withColumn("snapshot_date", utc_date("started_at"))


def responses_once(spark: SparkSession, root: str) -> DataFrame:
    """Logged responses, once per response id (repeated log rows are copies)."""
    return read_table(spark, root, "api_responses").dropDuplicates(["response_id"])


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Logged responses with their payloads, once per response id.

    Bodies are parsed where they are read, so none of them is shuffled.
    """
    return parse_payloads(read_table(spark, root, "api_responses")).drop("body").dropDuplicates(["response_id"])


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Add payload columns: ``is_object``, ``missing``, ``bad_measures``, ``valid`` and ``p``.

    ``missing`` lists absent required fields in the required order (all 16
    when the body is not a JSON object); ``bad_measures`` counts measures
    present with a value that is not a number; ``p`` holds the exact values.
    """
    keys = F.json_object_keys("body")
    exact = F.from_json("body", EXACT_PAYLOAD)
    text = F.from_json("body", TEXT_PAYLOAD)
    df = responses.withColumns({"__keys": keys, "p": exact, "__t": text})
    bad = F.lit(0)
    for f in MEASURE_FIELDS:
        bad = bad + (F.col(f"__t.{f}").isNotNull() & F.col(f"p.{f}").isNull()).cast("int")
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    df = df.withColumns({
        "is_object": F.col("__keys").isNotNull(),
        "missing": missing_keys(F.col("__keys"), REQUIRED_FIELDS),
        "bad_measures": bad,
        "ok_status": ok_status,
    })
    df = df.withColumn("valid", F.col("ok_status") & F.col("is_object")
                       & (F.size("missing") == 0) & (F.col("bad_measures") == 0))
    return df.drop("__keys", "__t")


def validate_runs(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Decide every run under the all-or-nothing rule; one row per run.

    Works on two aggregates: per (run, requested name) whether any and any
    valid response exists, and per run the counts of failed, invalid and
    incomplete responses.
    """
    per_key = parsed.groupBy("run_id", "requested_key").agg(
        F.max(F.col("valid").cast("int")).alias("__has_valid"))
    wanted = runs.select("run_id", F.explode(F.array_distinct("requested_keys")).alias("requested_key"))
    keyed = wanted.join(per_key, ["run_id", "requested_key"], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("__distinct_requested"),
        F.count("__has_valid").alias("answered"),
        F.count(F.when(F.col("__has_valid") == 1, 1)).alias("__valid_keys"))
    per_run = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("__responses"),
        F.count(F.when(~F.col("ok_status"), 1)).alias("failed_status"),
        F.count(F.when(F.col("ok_status") & ~F.col("is_object"), 1)).alias("invalid_body"),
        F.count(F.when(F.col("ok_status") & F.col("is_object") & (F.size("missing") > 0), 1))
        .alias("missing_fields"))
    out = runs.join(keyed, "run_id", "left").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("long")
    accepted = (F.coalesce(F.col("__responses"), zero) > 0) & \
        (F.coalesce(F.col("__valid_keys"), zero) == F.coalesce(F.col("__distinct_requested"), zero))
    return out.select(
        "run_id", "feed", "snapshot_date", "started_at", "finished_at", "attempt", "requested_keys",
        F.size("requested_keys").cast("long").alias("requested"),
        F.coalesce(F.col("answered"), zero).alias("answered"),
        F.coalesce(F.col("failed_status"), zero).alias("failed_status"),
        F.coalesce(F.col("invalid_body"), zero).alias("invalid_body"),
        F.coalesce(F.col("missing_fields"), zero).alias("missing_fields"),
        accepted.alias("accepted"))


def candidates(validated: DataFrame, parsed: DataFrame) -> DataFrame:
    """One snapshot row per valid status-200 response of an accepted run.

    The snapshot day is the run's start date in UTC, even when the response
    came after midnight; the area name is the body's, exactly as given.
    """
    acc = validated.where("accepted").select("run_id", "snapshot_date", "started_at")
    ok = keep_rows(parsed.select("run_id", "response_id", "requested_at", "p", "valid"), "valid")
    joined = ok.join(acc, "run_id", "inner")
    return joined.select(
        "snapshot_date", F.col("p.country").alias("country"),
        *[F.col(f"p.{f}").alias(FIELD_TO_COLUMN[f]) for f in MEASURE_FIELDS],
        "run_id", "started_at", "requested_at", "response_id")


def newest_candidates(cands: DataFrame) -> DataFrame:
    """Keep, per snapshot day and area, the candidate of the latest-started run, with its ``RUN_ORDER``.

    Ties on the start go to the larger run id (then the later response). A
    map-side combined ``max`` aggregate, so a much-polled area is no burden.
    """
    ordered = cands.withColumn("__o", F.struct(*RUN_ORDER))
    best = latest_per_key(ordered, ["snapshot_date", "country"], "__o", RAW_COLUMNS[2:])
    return best.select(*RAW_COLUMNS, "__o.*")


def last_run_wins(cands: DataFrame) -> DataFrame:
    """The raw row of the latest-started run for each snapshot day and area."""
    return newest_candidates(cands).select(*RAW_COLUMNS)


def accepted_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot rows from the fetch logs (the last accepted run winning).

    Responses that were logged twice need no removing here: copies change neither
    whether a name was answered nor which row is the last.
    """
    parsed = parse_payloads(read_table(spark, root, "api_responses")).drop("body")
    validated = validate_runs(fetch_runs(spark, root), parsed)
    return last_run_wins(candidates(validated, parsed))
