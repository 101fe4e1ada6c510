"""Pivot long-format readings back to the wide hourly format, with one column per city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skygauge.functions.clock import HOUR, time_bucket, time_bucket_start
from skygauge.functions.columns import div
from skygauge.functions.parsing import TIME_COLUMN
from skygauge.operators.joins import LookupTable, deal_out
from skygauge.operators.ranking import number_rows

FILE_KEY = ("metric", "country", "sheet")
CITIES_PER_SHEET = 50


def to_wide_csv_lines(
    values: DataFrame, stations: DataFrame, cities_per_sheet: int = CITIES_PER_SHEET
) -> DataFrame:
    """Build numbered CSV lines, with one file per metric, country and sheet (group of stations).

    Each cell holds a city's hourly maximum. A file's width is bounded by the sheet size and its
    length by the number of hours covered, so any one file fits in a single task.
    """
    positions = LookupTable(_assign_column_positions(stations, cities_per_sheet))
    city_names = F.sort_array(F.collect_list("city"))
    headers = positions.table.groupBy("country", "sheet").agg(
        F.translate(F.concat_ws(",", F.lit(TIME_COLUMN), city_names), " ", "_").alias(
            "header"
        )
    )
    max_exprs = ", ".join(
        f"max(if(seat = {n + 1}, value, NULL))" for n in range(cities_per_sheet)
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("hour")
    # Shuffle the narrow rows first: a partial aggregate would carry a value for every city column.
    cells = values.select(
        time_bucket("ts_utc", HOUR).alias("hour"), "value", "metric", "city"
    )
    n_cells = cells.count()
    data_lines = (
        positions.join(deal_out(cells, ["hour"], n_cells), ["city"], spread_by="hour")
        .groupBy("hour", *FILE_KEY, "width")
        .agg(F.expr(f"array({max_exprs}) AS highs"))
        .select(*FILE_KEY, "hour", _format_data_line().alias("line"))
        .transform(deal_out, FILE_KEY, n_cells)
        .withColumn("row", F.row_number().over(file_window))
    )
    # Explode each file's first data row into two rows to emit the header as line 0.
    row_number = F.col("row").cast("long")
    line_numbers = F.explode(
        F.sequence(F.when(row_number == 1, 0).otherwise(row_number), row_number)
    )
    line = F.when(F.col("line_no") == 0, F.col("header")).otherwise(F.col("line"))
    return (
        LookupTable(headers)
        .join(data_lines, ["country", "sheet"], spread_by="metric")
        .withColumn("line_no", line_numbers)
        .select(*FILE_KEY, "line_no", line.alias("line"))
    )


def _assign_column_positions(stations: DataFrame, cities_per_sheet: int) -> DataFrame:
    """Assign each station a ``sheet``, a 1-based column position (``seat``) and sheet ``width``."""
    numbered = number_rows(
        stations.select("country", "city"), ["country"], ["city"], "number"
    )
    city_index = F.col("number") - 1
    return numbered.select(
        "city",
        "country",
        (div(city_index, cities_per_sheet) + 1).cast("int").alias("sheet"),
        (city_index % cities_per_sheet + 1).cast("int").alias("seat"),
    ).withColumn("width", F.max("seat").over(Window.partitionBy("country", "sheet")))


def _format_data_line() -> Column:
    cells = (
        F.slice("highs", 1, "width").cast("array<decimal(10, 2)>").cast("array<string>")
    )
    return F.concat_ws(
        ",",
        time_bucket_start("hour", HOUR).cast("string"),
        F.array_join(cells, ",", ""),
    )
