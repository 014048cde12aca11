"""What the service's payloads look like over time: a profile of their fields and value types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import keep_rows
from cumulus.schemas import REQUIRED_FIELDS
from cumulus.sources.tables import read_table

#: JSON types by the first word of Spark's name for the type of a variant value; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def field_profile(responses: DataFrame) -> DataFrame:
    """Per top-level field and JSON type of its value: responses, first and last request.

    Only status-200 responses whose body is a JSON object count, repeated log
    rows once. Bodies become variant values, which keep every field with its own
    type: ``"1"`` and ``1`` differ, and so do ``null`` and a missing field.
    """
    parsed = responses.select("response_id", "requested_at", (F.col("http_status") == 200).alias("ok"),
                              F.try_parse_json("body").alias("body"))
    bodies = keep_rows(parsed.withColumn("ok", F.coalesce(
        F.col("ok") & F.schema_of_variant("body").startswith("OBJECT"), F.lit(False))), "ok")
    fields = bodies.lateralJoin(responses.sparkSession.tvf.variant_explode(F.col("body").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    typed = fields.select("response_id", "requested_at", F.col("key").alias("field"),
                          F.coalesce(F.try_element_at(names, kind), F.lit("number")).alias("json_type"))
    once = typed.groupBy("field", "json_type", "response_id").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    return once.groupBy("field", "json_type").agg(
        F.count("*").alias("responses"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    ).withColumn("required", F.col("field").isin(REQUIRED_FIELDS))


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """The profile of all logged payloads."""
    return field_profile(read_table(spark, root, "api_responses"))
