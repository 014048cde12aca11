"""How late and re-landed files revised each day's KPIs after they were first published.

A day is first published at its own end, from what was known then. Each raw row
is known from some day on and, if its file lands again, until some day. So one
plan covers all days: a day's rows known at its end are joined to the last
earlier row of their area that was known at that same moment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions import utc_date
from cumulus.operators.windows import cumulative_to_delta
from cumulus.plans import models
from cumulus.plans.warehouse import raw_history
from cumulus.schemas import CUMULATIVE_COUNTERS, RAW_COLUMNS
from cumulus.session import new_work_dir
from cumulus.sources.api_log import accepted_snapshot_rows
from cumulus.sources.landing import landed_lines, parse_lines, version_verdicts

FROM, UNTIL, STATE = "known_from", "known_until", "state_day"
COMPARED = ["countries_reporting", "total_cases", "total_deaths", "new_cases", "new_deaths"]


def known_rows(spark: SparkSession, root: str) -> DataFrame:
    """All raw rows ever loaded, with the first day at whose end they were known and the first at whose end no more.

    Null stands for no such limit. A fetched row dates from the day its run
    started, so it is known at the end of its own day.
    """
    lines = landed_lines(spark, root)
    parsed = parse_lines(lines)
    file = Window.partitionBy("file_name").orderBy("landed_at")
    valid = version_verdicts(parsed, lines).where("valid").select(
        "file_name", "landed_at", utc_date("landed_at").alias(FROM), utc_date(F.lead("landed_at").over(file)).alias(UNTIL))
    landed = parsed.join(valid, ["file_name", "landed_at"]).select(*RAW_COLUMNS, FROM, UNTIL)
    other = raw_history(spark, root).select(*RAW_COLUMNS).unionByName(accepted_snapshot_rows(spark, root))
    always = F.lit(None).cast("date")
    return other.withColumns({FROM: always, UNTIL: always}).unionByName(landed)


def _previous(rows: DataFrame) -> DataFrame:
    """For each area and state day, the last row of an earlier day that was known at the state day's end.

    Most rows are known from the next day on at the latest, and for good: the
    last of these is found by a window over an area's days. Any other row can
    only count up to the next such row, and is listed for each day until then.
    """
    for_good = F.coalesce(F.col(FROM) <= F.date_add("date_id", 1), F.lit(True)) & F.col(UNTIL).isNull()
    span = F.when(~for_good, F.struct(FROM, UNTIL))
    days = rows.groupBy("country_id", "date_id", span.alias("span")).agg(
        F.max(F.struct("date_id", *models.FACT_TIEBREAK)).alias("last"), F.max("first").alias("first"))
    area = Window.partitionBy("country_id").orderBy(F.unix_date("date_id"))
    steady = lambda c: F.when(F.col("span").isNull(), F.col(c))
    placed = days.withColumns({
        "before": F.max(steady("last")).over(area.rangeBetween(Window.unboundedPreceding, -1)),
        "next": F.min(steady("date_id")).over(area.rangeBetween(1, Window.unboundedFollowing)),
        "end": F.max("date_id").over(area.rangeBetween(Window.currentRow, Window.unboundedFollowing)),
    })
    since = F.greatest(F.col(f"span.{FROM}"), F.date_add("date_id", 1))
    until = F.least("next", F.date_sub(f"span.{UNTIL}", 1), "end")
    listed = placed.where(F.col("span").isNotNull() & (since <= until)).select(
        "country_id", F.explode(F.sequence(since, until)).alias(STATE), "last", F.lit(False).alias("first"))
    found = placed.select("country_id", F.col("date_id").alias(STATE), F.col("before").alias("last"), "first")
    return found.unionByName(listed).groupBy("country_id", STATE).agg(F.max("last").alias("last"), F.max("first").alias("first")) \
        .where(F.col("first") & F.col("last").isNotNull()).select("country_id", STATE, "last.*")


def first_kpis(rows: DataFrame) -> DataFrame:
    """Each day's KPIs as they were at its own end, from raw rows with the days on which they were known."""
    totals = models.daily_totals(models.stage(rows, FROM, UNTIL), FROM, UNTIL)
    known = F.coalesce(F.col(FROM) <= F.col("date_id"), F.lit(True)) & F.coalesce(F.col(UNTIL) > F.col("date_id"), F.lit(True))
    totals = totals.withColumn("first", known)
    own = totals.where("first").withColumn(STATE, F.col("date_id")).drop(FROM, UNTIL, "first")
    series = cumulative_to_delta(own.unionByName(_previous(totals)), ["country_id", STATE], "date_id", CUMULATIVE_COUNTERS,
                                 models.FACT_TIEBREAK, **models.unnamed_blocks("date_id"))
    return models.daily_kpis(series.where(F.col("date_id") == F.col(STATE)))


def kpi_revisions(rows: DataFrame) -> DataFrame:
    """First and final KPIs of each day that has rows in either state, and whether any differs."""
    final = models.daily_kpis(models.fact(models.stage(rows.where(F.col(UNTIL).isNull()))))
    named = lambda kpis, state: kpis.select("snapshot_date", *(F.col(c).alias(f"{state}_{c}") for c in COMPARED))
    both = named(first_kpis(rows), "first").join(named(final, "final"), "snapshot_date", "full")
    equal = [F.col(f"first_{c}").eqNullSafe(F.col(f"final_{c}")) for c in COMPARED]
    return both.select("snapshot_date", *(f"{state}_{c}" for c in COMPARED for state in ("first", "final")),
                       (~reduce(Column.__and__, equal)).alias("revised"))


def published_kpi_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revisions of all days; the loaded rows are parsed once and written to the work folder."""
    path = f"{new_work_dir(spark, 'revisions')}/known_rows"
    known_rows(spark, root).write.parquet(path)
    return kpi_revisions(spark.read.parquet(path))
