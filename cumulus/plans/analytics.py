"""Series analytics per area: isotonic repair of cumulative cases and forecasting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.series_models import forecast_series, isotonic_fit
from cumulus.plans import models
from cumulus.plans.landing_reports import refreshed_raw_rows
from cumulus.plans.warehouse import stg_covid_countries

REPAIR_SCHEMA = "country string, snapshot_date date, cases double, fitted_cases double, adjustment double"
FORECAST_SCHEMA = "country_id string, horizon int, target_date date, forecast double"


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("snapshot_date")
    fitted = isotonic_fit(pdf["cases"].to_numpy(dtype=float))
    return pd.DataFrame({"country": pdf["country"].to_numpy(), "snapshot_date": pdf["snapshot_date"].to_numpy(),
                         "cases": pdf["cases"].to_numpy(dtype=float), "fitted_cases": fitted,
                         "adjustment": fitted - pdf["cases"].to_numpy(dtype=float)})


def monotone_cases_repair(spark: SparkSession, root: str) -> DataFrame:
    """Closest non-decreasing fit of each area's cumulative cases (least squares).

    The observation for a day is the mean of that day's distinct staged case
    counts, so each area's group holds at most one row per day.
    """
    stg = stg_covid_countries(spark, root).where(F.col("country").isNotNull() & F.col("cases").isNotNull())
    obs = stg.groupBy("country", "snapshot_date").agg(F.expr("avg(DISTINCT cases)").cast("double").alias("cases"))
    return obs.groupBy("country").applyInPandas(_repair_group, REPAIR_SCHEMA)


def series_for_forecast(fct: DataFrame, min_rows: int = 28) -> DataFrame:
    """One row per area and day (daily new cases summed over tied rows), areas with enough rows."""
    f = fct.where(F.col("country_id").isNotNull())
    counts = f.groupBy("country_id").agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") >= min_rows)
    daily = f.join(counts.select("country_id"), "country_id", "left_semi").groupBy("country_id", "date_id").agg(
        F.sum("new_cases").cast("double").alias("new_cases"))
    return daily


def forecast_groups(daily: DataFrame, horizons: int = 7) -> DataFrame:
    """Forecast ``horizons`` days past each area's last day (see ``forecast_series``)."""
    hs = np.arange(1, horizons + 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_id")
        days = pd.to_datetime(pdf["date_id"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        pred = forecast_series(days, pdf["new_cases"].to_numpy(dtype=float), hs)
        last = pd.Timestamp(pdf["date_id"].iloc[-1])
        return pd.DataFrame({"country_id": pdf["country_id"].iloc[0], "horizon": hs.astype("int32"),
                             "target_date": [(last + pd.Timedelta(days=int(h))).date() for h in hs],
                             "forecast": pred})

    return daily.groupBy("country_id").applyInPandas(run, FORECAST_SCHEMA)


def new_cases_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day forecast of daily new cases for each area with at least 28 fact rows."""
    fct = models.fact(models.stage(refreshed_raw_rows(spark, root)))
    return forecast_groups(series_for_forecast(fct))
