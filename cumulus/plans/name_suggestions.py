"""Known area names that unknown requested ones were probably meant to be.

One unknown name makes the service answer 404, and that blocks its whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.api_log import responses_once

MAX_EDITS = 2


def close_names(unknown: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``name``, ``suggestion`` and ``edits`` of all pairs at most ``max_edits`` single-character edits apart.

    A known name is cut into one piece more than there may be edits, so one piece
    stays whole in any name that close, moved by ``max_edits`` places at most.
    Names meet by an equi-join on such pieces; only those pairs are compared.
    """
    pieces = max_edits + 1
    begin, end = f"(n * piece) div {pieces}", f"(n * (piece + 1)) div {pieces}"
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")
    cut = known.select(F.col("name").alias("suggestion"), F.length("name").alias("n"), numbers) \
        .selectExpr("suggestion", "n", "piece", f"substring(suggestion, int({begin}) + 1, int({end} - {begin})) AS part")
    length = F.length("name")
    asked = unknown.select("name", F.explode(F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)).alias("n")) \
        .select("name", "n", numbers) \
        .select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift")) \
        .where(F.expr(f"{begin} + shift >= 0")) \
        .selectExpr("name", "n", "piece", f"substring(name, int({begin} + shift) + 1, int({end} - {begin})) AS part")
    pairs = asked.join(cut, ["n", "piece", "part"]).select("name", "suggestion").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "suggestion")).where(F.col("edits") <= max_edits)


def suggest_names(responses: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each unknown name in ``responses`` its closest known names, or one row without a suggestion.

    A name is known if any response to it has status 200, and unknown if none has
    and one has 404. ``failed_runs`` counts the runs with such a 404.
    """
    names = responses.groupBy(F.col("requested_key").alias("name")).agg(
        F.coalesce(F.bool_or(F.col("http_status") == 200), F.lit(False)).alias("known"),
        F.count_distinct(F.when(F.col("http_status") == 404, F.col("run_id"))).alias("failed_runs"))
    unknown = names.where(~F.col("known") & (F.col("failed_runs") > 0)).select("name", "failed_runs")
    close = close_names(unknown, names.where("known"), max_edits)
    closest = close.groupBy("name").agg(F.min("edits").alias("edits"))
    best = close.join(closest, ["name", "edits"])
    return unknown.join(best, "name", "left").select(
        F.col("name").alias("requested_key"), "suggestion", "edits", "failed_runs")


def unknown_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for every unknown name in the response log."""
    return suggest_names(responses_once(spark, root))
