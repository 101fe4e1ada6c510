"""SQL views over the weather tables for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession

from skygauge.functions.plausibility import LIMITS, TEMPERATURE
from skygauge.weather.clear_sky import CLEAR_LABEL

YEARLY_STATION_SUMMARY_SQL = """
WITH temperatures AS (
    SELECT city, year(ts_utc) AS year, count(*) AS temperature_rows, avg(value) AS avg_temperature
    FROM readings
    WHERE metric = 'temperature' AND ts_utc IS NOT NULL AND value BETWEEN :low AND :high
    GROUP BY ALL
), skies AS (
    SELECT city, year(ts_utc) AS year, count(*) AS sky_rows,
           count_if(description = :clear) AS clear_rows
    FROM conditions
    WHERE ts_utc IS NOT NULL
    GROUP BY ALL
)
SELECT city, year, coalesce(temperature_rows, 0) AS temperature_rows, avg_temperature,
       coalesce(sky_rows, 0) AS sky_rows, coalesce(clear_rows, 0) AS clear_rows
FROM temperatures
FULL JOIN skies USING (city, year)
LEFT SEMI JOIN stations USING (city)
"""


def run_sql(
    spark: SparkSession,
    query: str,
    views: dict[str, DataFrame],
    parameters: dict | None = None,
) -> DataFrame:
    """Register ``views`` as session-scoped temporary views and run the SQL ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, parameters)


def yearly_station_summary(
    readings: DataFrame, conditions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each station's yearly mean temperature and sky observation counts using SQL."""
    views = {"readings": readings, "conditions": conditions, "stations": stations}
    low, high, _ = LIMITS[TEMPERATURE]
    parameters = {"low": low, "high": high, "clear": CLEAR_LABEL}
    return run_sql(readings.sparkSession, YEARLY_STATION_SUMMARY_SQL, views, parameters)
