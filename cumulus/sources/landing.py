"""Landed CSV files, stored one row per line of each landed file version.

A version is one landing of a file name; its line 1 is a header (skipped
whatever its names say) and every other line is a CSV record of the 17 raw
columns, bound by position. Parsing stays in Spark's regular-expression
functions, line by line, with no shuffle; only the per-version verdicts are
aggregated. A version is valid only when every data line parses, and each
file contributes the rows of its latest-landed valid version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions import utc_date
from cumulus.schemas import RAW_COLUMNS
from cumulus.sources.tables import read_table

# One CSV field: a double-quoted field with "" escapes, or an unquoted field
# without commas or quotes. Possessive quantifiers keep the regex engine from
# recursing once per character on long fields.
FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
FIELD_COUNT = len(RAW_COLUMNS)
WHOLE_LINE = f"^(?:{FIELD})(?:,(?:{FIELD})){{{FIELD_COUNT - 1}}}$"
EACH_FIELD = f"(?:^|,)({FIELD})"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
FILE_DATE = r"(\d{4}-\d{2}-\d{2})\.csv$"


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored landed lines."""
    return read_table(spark, root, "landed_csv")


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line; adds ``ok`` and the 17 typed raw columns.

    A line fails when it is not exactly 17 well-formed fields, when a
    non-empty numeric field is not a decimal number, or when the date field
    is not a valid ``YYYY-MM-DD`` date. The fields are handled as one array
    with higher-order functions, which keeps the generated code small.
    """
    data = lines.where(F.col("line_no") > 1).withColumn("__line", clean_line(F.col("line")))
    data = data.withColumns({
        "__shape": F.col("__line").rlike(WHOLE_LINE),
        # Field texts: quotes removed and "" unescaped; an unquoted empty field is NULL.
        "__t": F.expr(
            "transform(regexp_extract_all(__line, '" + EACH_FIELD.replace("'", "\\'") + "', 1), "
            "f -> CASE WHEN startswith(f, '\"') "
            "THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') "
            "WHEN f = '' THEN NULL ELSE f END)"),
    })
    data = data.withColumns({
        "__n": F.expr(
            f"transform(slice(__t, 3, {FIELD_COUNT - 2}), x -> try_cast(nullif(x, '') AS decimal(38,10)))"),
        "__date": F.try_to_date(F.get(F.col("__t"), 0), "yyyy-MM-dd"),
    })
    date_ok = F.coalesce(F.get(F.col("__t"), 0).rlike(DATE_TEXT) & F.col("__date").isNotNull(), F.lit(False))
    numbers_ok = F.expr(
        f"forall(sequence(0, {FIELD_COUNT - 3}), "
        "i -> nullif(get(__t, i + 2), '') IS NULL OR get(__n, i) IS NOT NULL)")
    data = data.withColumn("ok", F.col("__shape") & date_ok & F.coalesce(numbers_ok, F.lit(False)))
    values = [F.col("__date").alias("snapshot_date"), F.get(F.col("__t"), 1).alias("country")]
    values += [F.get(F.col("__n"), i).alias(name) for i, name in enumerate(RAW_COLUMNS[2:])]
    return data.select("file_name", "landed_at", "line_no", "ok", *values)


def version_verdicts(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per version: failing lines, first failing line, validity."""
    versions = lines.select("file_name", "landed_at").distinct()
    # Conditional aggregates rather than a filter on ``ok``, so the parse runs once per line.
    verdicts = parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.when(~F.col("ok"), 1)).alias("bad_lines"),
        F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first_bad_line"))
    v = versions.join(verdicts, ["file_name", "landed_at"], "left")
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    return v.select("file_name", "landed_at", bad_lines.alias("bad_lines"),
                    "first_bad_line", (bad_lines == 0).alias("valid"))


def latest_valid_versions(verdicts: DataFrame) -> DataFrame:
    """Per file name, the landing time of its latest valid version."""
    return verdicts.where("valid").groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def landed_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows from each file's latest valid landed version (repeated lines kept)."""
    lines = landed_lines(spark, root)
    parsed = parse_lines(lines)
    chosen = latest_valid_versions(version_verdicts(parsed, lines))
    rows = parsed.join(chosen, ["file_name", "landed_at"], "left_semi")
    return rows.select(*RAW_COLUMNS)


def rejected_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions with failing lines, and whether a later valid version supersedes them."""
    lines = landed_lines(spark, root)
    verdicts = version_verdicts(parse_lines(lines), lines)
    latest = latest_valid_versions(verdicts).withColumnRenamed("landed_at", "__latest_valid")
    bad = verdicts.where(~F.col("valid")).join(latest, "file_name", "left")
    return bad.select("file_name", "landed_at", "bad_lines", "first_bad_line",
                      F.coalesce(F.col("__latest_valid") > F.col("landed_at"), F.lit(False)).alias("superseded"))


def late_versions(spark: SparkSession, root: str, min_days: int = 2) -> DataFrame:
    """Versions landing ``min_days`` or more days after the day in their file name."""
    versions = landed_lines(spark, root).select("file_name", "landed_at").distinct()
    versions = versions.withColumn("snapshot_date", F.to_date(F.regexp_extract("file_name", FILE_DATE, 1)))
    versions = versions.withColumns({
        "days_late": F.datediff(utc_date("landed_at"), F.col("snapshot_date")).cast("int"),
        "version": F.row_number().over(Window.partitionBy("file_name").orderBy("landed_at")).cast("int"),
    })
    return versions.where(F.col("days_late") >= min_days).select(
        "file_name", "landed_at", "snapshot_date", "days_late", "version")
