"""Resolve and read a job's input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skygauge.filesystem import FileSystem
from skygauge.session import materialize
from skygauge.sources import csv_files
from skygauge.sources.deliveries import DeliverySource, FeedFolder, FeedTable
from skygauge.sources.tables import read_table, stream_table
from skygauge.weather.feed import parse_file_headers, header_columns
from skygauge.weather.stations import get_current_stations, with_country, with_time_zone


class InputTables:
    """The input tables in a data folder, with optional per-table path overrides.

    A path that ends in ``.parquet`` is a Parquet file or folder. ``feed_lines``, ``stations`` and
    ``station_lines`` may also be a raw CSV file or a folder of them. In the data folder, the lookup
    order is ``<name>.parquet``, ``<name>.csv``, then the subfolder ``<name>``. A ``manifest``
    maps wide CSV files to metrics when their paths do not include the metric name.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **paths: str | None
    ):
        self.spark = spark
        self.files_per_batch: int | None = None
        self.manifest: DataFrame | None = None
        self._folder = folder
        self._paths = {name: path for name, path in paths.items() if path}

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        resolved_path = self._find(name)
        if resolved_path is None:
            raise FileNotFoundError(
                f"no input named {name} in {self._folder or 'the arguments'}"
            )
        return resolved_path

    def has(self, name: str) -> bool:
        """Return whether a path can be resolved for the table ``name``."""
        return self._find(name) is not None

    def is_parquet(self, name: str) -> bool:
        """Return whether the table ``name`` is Parquet rather than raw CSV."""
        return self.path(name).rstrip("/").endswith(".parquet")

    def stream(self, name: str) -> DataFrame:
        """Stream a Parquet table's new files, at most ``files_per_batch`` per micro-batch."""
        return stream_table(self.spark, name, self.path(name), self.files_per_batch)

    @cached_property
    def feed_lines(self) -> DataFrame:
        """The lines of the delivered wide-format files."""
        if self.is_parquet("feed_lines"):
            return self._read("feed_lines")
        return FeedFolder(
            self.spark, self.path("feed_lines"), self.manifest
        ).all_lines()

    @property
    def deliveries(self) -> DeliverySource:
        """The ``feed_lines`` input as a source for incremental loads."""
        if self.is_parquet("feed_lines"):
            return FeedTable(self.feed_lines)
        return FeedFolder(self.spark, self.path("feed_lines"), self.manifest)

    @cached_property
    def station_lines(self) -> DataFrame:
        """The lines of the station list's update files."""
        if self.is_parquet("station_lines"):
            return self._read("station_lines")
        return csv_files.read_station_files(self.spark, self.path("station_lines"))

    @cached_property
    def stations(self) -> DataFrame:
        """The station list.

        Parquet input may have extra columns. CSV input must have no invalid lines or duplicate
        names.
        """
        if self.is_parquet("stations"):
            return self.spark.read.parquet(self.path("stations"))
        lines = csv_files.read_station_files(self.spark, self.path("stations"))
        return materialize(get_current_stations(lines, strict=True))

    @cached_property
    def stations_with_country(self) -> DataFrame:
        """The stations with ``country``, looked up in ``places`` if the column is missing."""
        if "country" in self.stations.columns:
            return self.stations
        return with_country(self.stations, self.places)

    @cached_property
    def stations_with_zone(self) -> DataFrame:
        """The stations with ``tz``, looked up in ``zones`` if the column is missing."""
        if "tz" in self.stations.columns:
            return self.stations
        return with_time_zone(self.stations, self.zones)

    @cached_property
    def enriched_stations(self) -> DataFrame:
        """The stations with both ``country`` and ``tz``, materialized once."""
        enriched = self.stations_with_zone
        if "country" not in enriched.columns:
            enriched = with_country(enriched, self.places)
        return materialize(enriched.select("city", "lat", "lon", "country", "tz"))

    @property
    def readings(self) -> DataFrame:
        """Live numeric telemetry."""
        return self._read("readings")

    @property
    def conditions(self) -> DataFrame:
        """Live sky descriptions."""
        return self._read("conditions")

    @property
    def mobile_reports(self) -> DataFrame:
        """Reports from ships and vehicles."""
        return self._read("mobile_reports")

    @property
    def places(self) -> DataFrame:
        """The gazetteer."""
        return self._read("places")

    @property
    def zones(self) -> DataFrame:
        """The time-zone polygons."""
        return self._read("zones")

    @property
    def city_mentions(self) -> dict[str, DataFrame]:
        """Rows that reference a ``city``, keyed by source. Wide files use their header columns."""
        columns = header_columns(parse_file_headers(self.feed_lines))
        return {
            "readings": self.readings,
            "conditions": self.conditions,
            "feed_lines": columns,
        }

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def _find(self, name: str) -> str | None:
        if name not in self._paths and self._folder:
            fs = FileSystem(self.spark)
            candidates = (
                f"{self._folder}/{name}{suffix}" for suffix in (".parquet", ".csv", "")
            )
            self._paths[name] = next(filter(fs.exists, candidates), None)
        return self._paths.get(name)
