"""Quality control and correction of the live readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygauge.functions.clock import timestamp_literal
from skygauge.session import new_scratch_path
from skygauge.sources.inputs import InputTables
from skygauge.weather.readings import (
    get_latest_versions,
    filter_plausible,
    filter_temperatures,
)
