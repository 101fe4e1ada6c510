"""Detect and correct sensor level shifts by comparing each station with its neighbours."""

import itertools
from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skygauge.functions.plausibility import HUMIDITY, PRESSURE, TEMPERATURE
from skygauge.models.seasonal_cycle import RADIANS_PER_DAY
from skygauge.operators.joins import LookupTable
from skygauge.operators.neighbourhoods import Neighbourhoods
from skygauge.session import register_module_by_value, materialize_to_parquet
from skygauge.weather.readings import SERIES_KEYS, collect_hourly_series
from skygauge.weather.stations import nearest_stations

register_module_by_value(__name__)

# Minimum shift that counts as a sensor change, in kelvin, percent and hPa.
MIN_SHIFTS = {TEMPERATURE: 1.5, HUMIDITY: 6.0, PRESSURE: 2.0}

# With three or more neighbours, the median is robust to a shift in one of them.
_MIN_NEIGHBOURS = 3
# A candidate step is low-gain if it explains less than this multiple of the noise variance.
_IDLE_GAIN = 9.0
_HISTORY_SCHEMA = "city string, metric string, steps array<struct<day date, shift double, score double>>"
_ANOMALY_SCHEMA = (
    "city string, metric string, period long, times array<int>, values array<double>"
)
_EPOCH = date(1970, 1, 1)


def sensor_histories(
    readings: DataFrame,
    stations: DataFrame,
    *,
    neighbours: int = 7,
    max_km: float = 1000.0,
    min_shifts: Mapping[str, float] = MIN_SHIFTS,
    min_score: float = 5.0,
    min_days: int = 30,
) -> DataFrame:
    """Return the detected ``steps`` (possibly empty) per station and metric that can be checked.

    Weather affects neighbouring stations alike, whereas a sensor change affects only one. A step
    in the difference from the neighbours is reported if it reaches the ``min_shifts`` threshold
    and ``min_score`` standard errors, and is at least ``min_days`` compared days from the next.
    Series that share fewer than twice ``min_days`` days with three neighbours are omitted.
    """
    schema = to_arrow_schema(StructType.fromDDL(_HISTORY_SCHEMA))

    def detect_steps(yearly_runs: pa.Table) -> pa.Table:
        days, values, medians = _merge_runs_by_time(yearly_runs, "values", "medians")
        if len(days) < 2 * min_days:
            return schema.empty_table()
        key = {name: yearly_runs[name][0].as_py() for name in SERIES_KEYS}
        model = _StepRegression(days * RADIANS_PER_DAY, values - medians, min_days)
        detected = model.significant_steps(min_shifts[key["metric"]], min_score)
        steps = [
            {
                "day": _EPOCH + timedelta(int(days[changepoint])),
                "shift": shift,
                "score": score,
            }
            for changepoint, shift, score in zip(*detected)
        ]
        return pa.Table.from_pylist([key | {"steps": steps}], schema)

    anomalies = materialize_to_parquet(_daily_anomalies(readings))
    reporting_stations = stations.join(
        anomalies.select("city").distinct(), "city", "left_semi"
    )
    neighbour_pairs = nearest_stations(reporting_stations, neighbours, max_km)
    neighbourhoods = Neighbourhoods.listed(stations, neighbour_pairs)
    with_medians = neighbourhoods.run_medians(anomalies, ["metric"], _MIN_NEIGHBOURS)
    return with_medians.groupBy(*SERIES_KEYS).applyInArrow(
        detect_steps, _HISTORY_SCHEMA
    )


def level_shifts(histories: DataFrame) -> DataFrame:
    """Explode sensor histories into one row per step, with its start ``day`` and ``shift``."""
    return histories.select(*SERIES_KEYS, F.inline("steps"))


def homogenize(readings: DataFrame, histories: DataFrame) -> DataFrame:
    """Add a ``homogenized`` value, aligned with the current sensor by adding all later shifts.

    Series that could not be ``checked`` have a null ``adjustment`` and keep their original values.
    """
    later_steps = F.filter("steps", lambda step: step["day"] > F.to_date("ts_utc"))
    adjustment = F.aggregate(
        later_steps["shift"], F.lit(0.0), lambda acc, shift: acc + shift
    )
    return (
        LookupTable(histories)
        .join(readings, SERIES_KEYS, spread_by="ts_utc", how="left")
        .select(*SERIES_KEYS, "ts_utc", "value", adjustment.alias("adjustment"))
        .withColumn("homogenized", F.col("value") + F.zeroifnull("adjustment"))
        .withColumn("checked", F.col("adjustment").isNotNull())
    )


def _daily_anomalies(readings: DataFrame) -> DataFrame:
    """Compute daily medians with annual and diurnal cycles removed, to avoid reporting-hour bias.

    Consecutive duplicate hourly values are dropped so a stuck sensor is not mistaken for a shift.
    On a short record the annual harmonic only captures a trend, which is sufficient here.
    It is constant within a day, so it is fitted to daily means weighted by their hour counts.
    Each row holds one year of a series, with ``times`` in days since the Unix epoch.
    """
    return (
        collect_hourly_series(readings, SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .applyInArrow(_daily_medians, _ANOMALY_SCHEMA)
    )


def _merge_runs_by_time(runs: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten ``times`` and the given array columns across one series' runs, sorted by time."""
    arrays = [
        runs[name].combine_chunks().flatten().to_numpy() for name in ("times", *columns)
    ]
    order = arrays[0].argsort(kind="stable")
    return [array[order] for array in arrays]


def _daily_medians(runs: pa.Table) -> pa.Table:
    """Compute a series' daily medians after removing its annual harmonic and hour-of-day means."""
    hours, values = _merge_runs_by_time(runs, "values")
    is_changed = np.append(True, values[1:] != values[:-1])
    (days, hour), values = np.divmod(hours[is_changed], 24), values[is_changed]
    days, day_idx = np.unique(days - (_EPOCH - date.min).days, return_inverse=True)
    counts = np.bincount(day_idx)
    harmonic = _fit_annual_harmonic(days, np.bincount(day_idx, values) / counts, counts)
    if harmonic is None:
        return pa.table({})
    residuals = values - harmonic[day_idx]
    grid = np.full((len(days), 24), np.nan)
    grid[day_idx, hour] = (
        residuals - np.bincount(hour, residuals)[hour] / np.bincount(hour)[hour]
    )
    middle_values = np.take_along_axis(
        np.sort(grid), np.column_stack([counts - 1, counts]) // 2, axis=1
    )
    years, year_starts = np.unique(_to_epoch_units(days, "Y"), return_index=True)
    offsets = np.append(year_starts, len(days))
    columns = {name: pa.repeat(runs[name][0], len(years)) for name in SERIES_KEYS} | {
        "period": years
    }
    columns["times"] = pa.ListArray.from_arrays(offsets, days.astype(np.int32))
    columns["values"] = pa.ListArray.from_arrays(offsets, middle_values.mean(axis=1))
    return pa.table(columns)


def _to_epoch_units(days: np.ndarray, unit: str) -> np.ndarray:
    return days.astype("datetime64[D]").astype(f"datetime64[{unit}]").astype(np.int64)


def _fit_annual_harmonic(
    days: np.ndarray, means: np.ndarray, weights: np.ndarray
) -> np.ndarray | None:
    """Return the daily weighted least-squares fit, or None if singular or in one calendar month."""
    phase = days * RADIANS_PER_DAY
    terms = np.array([np.cos(phase), np.sin(phase), means])
    term_means = (terms * weights).sum(axis=1) / weights.sum()
    second_moments = (terms[:2, None] * terms * weights).sum(axis=2) / weights.sum()
    (cc, cs, cv), (_, ss, sv) = second_moments - np.outer(term_means[:2], term_means)
    determinant = cc * ss - cs**2
    if not determinant or not np.ptp(_to_epoch_units(days, "M") % 12):
        return None
    coefficients = np.array([cv * ss - sv * cs, sv * cc - cv * cs]) / determinant
    return term_means[2] + coefficients @ (terms[:2] - term_means[:2, None])


class _SegmentStats(NamedTuple):
    """The ``means`` and centred ``products`` of cosine, sine and value between two changepoints.

    ``cuts`` has one column per candidate changepoint: its index, the three centred cumulative
    sums, the centred sum of squares of a unit step there, and the products of the first two sums.
    """

    means: np.ndarray
    products: tuple[float, ...]
    cuts: np.ndarray


class _StepRegression:
    """Least-squares regression of a station's daily differences on an annual harmonic plus steps.

    The harmonic and steps are fitted jointly because a shift also distorts the station's own cycle.
    Each segment between steps has its own intercept, so a candidate fit needs only per-segment
    sums, most of which are cached from the previous fit.
    """

    def __init__(self, phase: np.ndarray, values: np.ndarray, min_days: int):
        self.terms = np.array([np.cos(phase), np.sin(phase), values])
        self.n_days = len(values)
        self.min_days = max(min_days, 1)
        self._known: dict[tuple[int, int], _SegmentStats] = {}

    def significant_steps(
        self, min_shift: float, min_score: float
    ) -> tuple[list, list, list]:
        """Return changepoints, shifts and scores using forward selection and backward elimination.

        Selection stops after two consecutive low-gain steps or when no candidates remain. One
        low-gain step is tolerated because a temporary shift only shows once both ends are fitted.
        """
        changepoints, low_gain_streak = [], 0
        while low_gain_streak < 2 and (best := self._best_step(changepoints)):
            # Undetected steps inflate the residual variance but barely affect first differences.
            residual_diffs = np.diff(self._fit(changepoints)[0])
            noise_variance = max(
                residual_diffs @ residual_diffs / len(residual_diffs) / 2, 1e-9
            )
            changepoints = sorted([*changepoints, best[0]])
            low_gain_streak = (
                low_gain_streak + 1 if best[1] / noise_variance < _IDLE_GAIN else 0
            )
        while changepoints:
            for changepoint in list(changepoints):
                changepoints.remove(changepoint)
                changepoints = sorted([*changepoints, self._best_step(changepoints)[0]])
            shifts, scores = self._measure(changepoints)
            threshold_ratios = np.minimum(
                np.abs(shifts) / min_shift, scores / min_score
            )
            if threshold_ratios.min() >= 1:
                return changepoints, list(shifts), list(scores)
            del changepoints[threshold_ratios.argmin()]
        return [], [], []

    def _stretch(self, start: int, end: int) -> _SegmentStats:
        if (start, end) not in self._known:
            terms = self.terms[:, start:end]
            length = end - start
            means = terms.sum(axis=1) / length
            centred = terms - means[:, None]
            offsets = np.arange(self.min_days, length - self.min_days + 1)
            c, s, v = centred.cumsum(axis=1)[:, self.min_days - 1 :][:, : len(offsets)]
            step_sum_squares = offsets * (length - offsets) / length
            candidates = np.array(
                [start + offsets, c, s, v, step_sum_squares, c * c, 2 * c * s, s * s]
            )
            products = tuple((centred[:2] @ centred.T).ravel().tolist())
            self._known[start, end] = _SegmentStats(means, products, candidates)
        return self._known[start, end]

    def _wave(
        self, changepoints: list[int]
    ) -> tuple[list[_SegmentStats], np.ndarray, np.ndarray]:
        """Return the segments, coefficients that remove the harmonic, and its unscaled covariance.

        The covariance is the upper triangle of the inverse Gram matrix of centred cosine and sine.
        """
        segments = [
            self._stretch(*bounds)
            for bounds in itertools.pairwise([0, *changepoints, self.n_days])
        ]
        cc, cs, cv, _, ss, sv = map(
            sum, zip(*[segment.products for segment in segments])
        )
        scale = 1 / determinant if (determinant := cc * ss - cs * cs) > 0 else 0.0
        coefficients = np.array(
            [(sv * cs - cv * ss) * scale, (cv * cs - sv * cc) * scale, 1.0]
        )
        return segments, coefficients, np.array([ss * scale, -cs * scale, cc * scale])

    def _best_step(self, changepoints: list[int]) -> tuple[int, float] | None:
        """Score candidates by cumulative sums and return the best one's index and gain, if any."""
        segments, coefficients, covariance = self._wave(changepoints)
        candidates = np.concatenate([segment.cuts for segment in segments], axis=1)
        if not candidates.size:
            return None
        gain = (coefficients @ candidates[1:4]) ** 2 / np.maximum(
            candidates[4] - covariance @ candidates[5:], 1e-9
        )
        best_idx = gain.argmax()
        return int(candidates[0, best_idx]), gain[best_idx]

    def _fit(
        self, changepoints: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return daily residuals, step sizes, and step variances assuming unit noise variance."""
        segments, coefficients, covariance = self._wave(changepoints)
        means = np.array([segment.means for segment in segments])
        lengths = np.diff([0, *changepoints, self.n_days])
        c, s, _ = mean_diffs = (means[1:] - means[:-1]).T
        variances = (
            1 / lengths[1:] + 1 / lengths[:-1] + covariance @ [c * c, 2 * c * s, s * s]
        )
        return (
            coefficients @ self.terms - (means @ coefficients).repeat(lengths),
            coefficients @ mean_diffs,
            variances,
        )

    def _measure(self, changepoints: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return step sizes and their absolute t-statistics, adjusted for lag-1 autocorrelation."""
        residuals, shifts, variances = self._fit(changepoints)
        sum_squares = max(residuals @ residuals, 1e-12)
        autocorr = min(max(residuals[1:] @ residuals[:-1] / sum_squares, 0), 0.95)
        noise_variance = (
            sum_squares
            / (self.n_days - 3 - len(changepoints))
            * (1 + autocorr)
            / (1 - autocorr)
        )
        return shifts, np.abs(shifts) / np.sqrt(noise_variance * variances)
