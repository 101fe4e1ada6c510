"""Impute a station's missing days from the nearest reporting station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.operators.joins import LookupTable
from skygauge.session import materialize
from skygauge.weather.readings import daily_means
from skygauge.weather.stations import nearest_stations


def impute_from_neighbour(
    temperatures: DataFrame,
    stations: DataFrame,
    *,
    min_shared_days: int = 30,
    min_donor_span: float = 1.0,
) -> DataFrame:
    """Return an ``estimate`` per missing day in a station's date range that has ``donor`` data.

    Estimates come from a linear regression over the days both stations reported. Stations are
    skipped if they have too few overlapping days, or if the donor varied too little on them.
    """
    daily = materialize(daily_means(temperatures))
    reporting_stations = stations.join(
        daily.select("city").distinct(), "city", "left_semi"
    )
    donors = nearest_stations(reporting_stations, k=1).select(
        "city", F.col("neighbour").alias("donor")
    )
    donor_daily = daily.select(
        F.col("city").alias("donor"), "day", F.col("value").alias("given")
    )
    candidates = LookupTable(donors).join(donor_daily, ["donor"], spread_by="day")

    station_value = F.col("value")
    donor_value = F.col("given")
    paired_donor_value = F.when(station_value.isNotNull(), donor_value)
    observed_day = F.when(station_value.isNotNull(), F.col("day"))

    def per_city(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("city"))

    has_reliable_fit = (per_city(F.count(paired_donor_value)) >= min_shared_days) & (
        per_city(F.max(paired_donor_value)) - per_city(F.min(paired_donor_value))
        > min_donor_span
    )
    is_in_date_range = F.col("day").between(
        per_city(F.min(observed_day)), per_city(F.max(observed_day))
    )
    estimate = (
        per_city(F.regr_intercept(station_value, donor_value))
        + per_city(F.regr_slope(station_value, donor_value)) * donor_value
    )
    return (
        candidates.join(daily, ["city", "day"], "full")
        .withColumns(
            {
                "is_fillable": has_reliable_fit
                & is_in_date_range
                & station_value.isNull(),
                "estimate": estimate,
            }
        )
        .filter("is_fillable")
        .select("city", "day", "donor", "estimate")
    )
