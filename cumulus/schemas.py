"""Column names and Spark schemas of the snapshot warehouse.

The raw history stores every measure as an exact decimal, bound to CSV
columns by position. Staging turns the counts into whole numbers and keeps
the source rates exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DECIMAL = T.DecimalType(38, 10)
RATIO_DECIMAL = T.DecimalType(24, 4)
AVERAGE_DECIMAL = T.DecimalType(22, 2)

# The 16 fields every JSON payload must carry, in raw column order.
REQUIRED_FIELDS = [
    "country", "cases", "deaths", "recovered", "active", "critical",
    "casesPerOneMillion", "deathsPerOneMillion", "tests", "testsPerOneMillion",
    "population", "oneCasePerPeople", "oneDeathPerPeople", "oneTestPerPeople",
    "activePerOneMillion", "recoveredPerOneMillion",
]

# Raw table columns, in stored (and CSV) order.
RAW_COLUMNS = [
    "snapshot_date", "country", "cases", "deaths", "recovered", "active", "critical",
    "cases_per_one_million", "deaths_per_one_million", "tests", "tests_per_one_million",
    "population", "one_case_per_people", "one_death_per_people", "one_test_per_people",
    "active_per_one_million", "recovered_per_one_million",
]

# Raw measure column for each payload field (the payload's own camelCase names).
FIELD_TO_COLUMN = dict(zip(REQUIRED_FIELDS, RAW_COLUMNS[1:]))
MEASURE_FIELDS = REQUIRED_FIELDS[1:]
MEASURE_COLUMNS = RAW_COLUMNS[2:]

# Whole-number counts staged as 64-bit integers.
LONG_COUNTS = ["cases", "deaths", "recovered", "active", "critical", "tests", "population"]
# People-per-event figures staged as 32-bit integers.
INT_COUNTS = ["one_case_per_people", "one_death_per_people", "one_test_per_people"]
COUNT_COLUMNS = LONG_COUNTS + INT_COUNTS
# Source-supplied rates, kept exact.
RATE_COLUMNS = [
    "cases_per_one_million", "deaths_per_one_million", "tests_per_one_million",
    "active_per_one_million", "recovered_per_one_million",
]

STAGED_COLUMNS = (
    ["snapshot_date", "country"] + LONG_COUNTS + RATE_COLUMNS + INT_COUNTS
)

# Cumulative counters and the delta column derived from each.
CUMULATIVE_COUNTERS = {
    "cases": "new_cases",
    "deaths": "new_deaths",
    "recovered": "new_recovered",
    "tests": "new_tests",
}

FACT_COLUMNS = [
    "date_id", "country_id", "cases", "deaths", "recovered", "active", "critical", "tests",
    "new_cases", "new_deaths", "new_recovered", "new_tests",
    "cases_per_one_million", "deaths_per_one_million", "tests_per_one_million",
    "active_per_one_million", "recovered_per_one_million",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("snapshot_date", T.DateType()), T.StructField("country", T.StringType())]
    + [T.StructField(c, RAW_DECIMAL) for c in MEASURE_COLUMNS]
)

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_keys", T.ArrayType(T.StringType())),
])

API_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_key", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANDED_CSV_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
