"""Country temperature series adjusted for bias from stations opening and closing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.columns import div
from skygauge.weather.readings import monthly_means
from skygauge.weather.stations import join_country


def adjusted_series(
    temperatures: DataFrame, stations: DataFrame, n_iterations: int = 20
) -> DataFrame:
    """Return each country-month's raw mean of city means and its level adjusted for city offsets.

    Levels and offsets are estimated by alternating averages for ``n_iterations``, starting from
    zero offsets. Both steps are linear, so an iteration can be expressed in levels alone::

        level[m] = (departure[m] + sum over n of coupling[m, n] * level[n]) / cities[m]

    ``departure`` sums each city's deviation from its own mean in month m, and ``coupling`` sums
    the reciprocal month count of each city observed in both m and n. Cities are therefore
    aggregated once, and the iterations run on one month-by-month matrix per country.
    """
    city_window = Window.partitionBy("city")
    # Cities with the same months have the same couplings, so aggregate them before the explode.
    coverage_groups = (
        join_country(monthly_means(temperatures), stations)
        .withColumn("period", F.col("year") * 12 + F.col("month") - 1)
        .withColumn("periods", F.sort_array(F.collect_list("period").over(city_window)))
        .withColumn("departure", F.col("value") - F.avg("value").over(city_window))
        .groupBy("country", "period", "periods")
        .agg(
            F.count("*").alias("cities"),
            F.sum("value").alias("total"),
            F.sum("departure").alias("departure"),
        )
    )
    matrix = (
        coverage_groups.withColumn("coupling", F.col("cities") / F.size("periods"))
        .withColumn("other", F.explode("periods"))
        .groupBy("country", "period", "other")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("coupling", "cities", "total", "departure")
            ]
        )
    )

    def estimate_levels(entries: pd.DataFrame) -> pd.DataFrame:
        months = entries[entries["period"] == entries["other"]].sort_values("period")
        coupling = entries.pivot(
            index="period", columns="other", values="coupling"
        ).to_numpy()
        level = raw_mean = months["total"] / months["cities"]
        for _ in range(n_iterations - 1):
            level = (months["departure"] + np.nan_to_num(coupling) @ level) / months[
                "cities"
            ]
        return months[["country", "period", "cities"]].assign(
            raw_value=raw_mean, adjusted_value=level
        )

    schema = "country string, period int, cities bigint, raw_value double, adjusted_value double"
    return (
        matrix.groupBy("country")
        .applyInPandas(estimate_levels, schema)
        .select(
            "country",
            div("period", 12).cast("int").alias("year"),
            (F.col("period") % 12 + 1).alias("month"),
            "cities",
            "raw_value",
            "adjusted_value",
        )
    )
