"""Linear trend estimation per area and series.

The Theil-Sen slope is the median of the slopes between all pairs of years in a row. Spark's array
functions would evaluate each pair in interpreted mode, so it is vectorized with NumPy over Arrow batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grainsight.datasets.indicators import AREA_SERIES_KEY, average_duplicates
from grainsight.functions.arithmetic import snap_to_zero
from grainsight.operators.reshape import find_year_columns
from grainsight.runtime import portable

_TREND_METRICS_SCHEMA = (
    "years int, first_year int, last_year int, slope double, robust_slope double"
)


def compute_yearly_slopes(wide: DataFrame) -> DataFrame:
    """Compute annual least-squares and Theil-Sen slopes for each area and series with two or more observations."""
    year_columns = find_year_columns(wide, "indicator_wide")
    years = np.array(list(year_columns), dtype=np.int32)

    @portable
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(
                [
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in year_columns.values()
                ]
            )
            has_enough_points = (~np.isnan(values)).sum(axis=1) >= 2
            keys = {
                name: batch[name].filter(has_enough_points) for name in AREA_SERIES_KEY
            }
            yield pa.record_batch(keys | _fit_slopes(years, values[has_enough_points]))

    means = average_duplicates(wide)
    slopes = means.mapInArrow(
        fit_batches,
        f"{means.select(*AREA_SERIES_KEY).schema.toDDL()}, {_TREND_METRICS_SCHEMA}",
    )
    return slopes.withColumns(
        {name: snap_to_zero(name) for name in ("slope", "robust_slope")}
    )


def _fit_slopes(years: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the trend metrics for each row of ``values``, where NaN marks a missing year."""
    observed_years = np.where(np.isnan(values), np.nan, years)
    num_points = (~np.isnan(values)).sum(axis=1, dtype=np.int32)
    dx = observed_years - np.nanmean(observed_years, axis=1, keepdims=True)
    dy = values - np.nanmean(values, axis=1, keepdims=True)

    i, j = np.triu_indices(len(years), 1)
    # Pairs with a missing year have a NaN slope and sort last.
    pair_slopes = np.sort(
        (values.take(j, axis=1) - values.take(i, axis=1)) / (years[j] - years[i])
    )
    row_idx = np.arange(len(values))
    num_pairs = num_points * (num_points - 1) // 2
    return {
        "years": num_points,
        "first_year": np.nanmin(observed_years, axis=1).astype(np.int32),
        "last_year": np.nanmax(observed_years, axis=1).astype(np.int32),
        "slope": np.nansum(dx * dy, axis=1) / np.nansum(dx * dx, axis=1),
        "robust_slope": (
            pair_slopes[row_idx, (num_pairs - 1) // 2]
            + pair_slopes[row_idx, num_pairs // 2]
        )
        / 2,
    }
