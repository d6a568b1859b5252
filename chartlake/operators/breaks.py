"""Level shifts in daily series: the cheapest division of each series into stretches around their means.

A division costs the squared distances of all values from their stretch's mean, plus a penalty per
stretch after the first: the logarithm of the number of days times the mean squared change from one
day to the next.  Steady growth of noise thus does not split a series, a lasting shift does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.time import snapshot_date

TOLERANCE = 1e-6  # costs closer than this count as equal
CELLS = 1 << 20  # values of the series that are divided together


def stretch_starts(series: np.ndarray) -> np.ndarray:
    """For integer series of equal length, one a row: whether a stretch starts on each day.

    Works from the last day backwards: the best division from day i on is its first stretch, up to
    any later day, and the best division from there.  Of equal costs the one with fewer stretches
    wins, then the one whose next stretch starts earlier.
    """
    count, days = series.shape
    changes = np.diff(series, axis=1).astype(float)
    penalty = np.log(days) * (changes ** 2).mean(axis=1) if days > 1 else np.zeros(count)
    series = series - np.rint(series.mean(axis=1, keepdims=True)).astype(np.int64)
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (series, series * series))
    cost, stretches = np.zeros((count, days + 1)), np.zeros((count, days + 1), np.int64)
    following = np.full((count, days + 1), days)
    rows = np.arange(count)
    for i in range(days - 1, -1, -1):
        length = np.arange(1, days - i + 1)
        total = sums[:, i + 1:] - sums[:, i:i + 1]
        spread = ((squares[:, i + 1:] - squares[:, i:i + 1]) * length - total * total) / length
        costs = spread + cost[:, i + 1:] + penalty[:, None] * (length < days - i)
        equal = costs < costs.min(axis=1, keepdims=True) + TOLERANCE
        best = np.where(equal, stretches[:, i + 1:], days + 1).argmin(axis=1)
        cost[:, i], stretches[:, i], following[:, i] = costs[rows, best], stretches[rows, i + 1 + best] + 1, i + 1 + best
    starts, at = np.zeros((count, days + 1), bool), np.zeros(count, np.int64)
    while (at < days).any():
        starts[rows, at] = True
        at = np.where(at < days, following[rows, at], days)
    return starts[:, :days]


def artist_trend_breaks(history: DataFrame) -> DataFrame:
    """Stretches of days over which an artist name's number of distinct tracks kept to one level.

    Every name has a value for each day that history holds, 0 where it does not occur.  A row per
    stretch: ``start_date``, ``end_date``, ``mean_tracks`` and its ``change`` from the stretch before.
    """
    day = snapshot_date("data_last_refreshed_ts6")
    days = sorted(r[0] for r in history.select(day).distinct().collect())  # bounded by the calendar
    tracks = (history.groupBy("artist_name", day.alias("day")).agg(F.countDistinct("track_id").alias("tracks"))
              .groupBy("artist_name").agg(F.collect_list(F.struct("day", "tracks")).alias("seen")))

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calendar, size = np.array(days, "datetime64[D]"), max(CELLS // len(days), 1)
        for frame in frames:
            for part in (frame.slice(i, size) for i in range(0, len(frame), size)):
                seen = part.column(1).flatten()
                on, found = (side.to_numpy(zero_copy_only=False) for side in seen.flatten())
                series = np.zeros((len(part), len(days)), np.int64)
                series[np.repeat(np.arange(len(part)), part.column(1).value_lengths().to_numpy()),
                       np.searchsorted(calendar, on.astype("datetime64[D]"))] = found
                row, start = np.nonzero(stretch_starts(series))
                first = np.append(True, row[1:] != row[:-1])
                end = np.append(np.where(first[1:], len(days), start[1:]), len(days))
                sums = np.pad(np.cumsum(series, axis=1), ((0, 0), (1, 0)))
                means = (sums[row, end] - sums[row, start]) / (end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(calendar[start]), pa.array(calendar[end - 1]), pa.array(means),
                     pa.array(np.diff(means, prepend=0), mask=first)],
                    ["artist_name", "start_date", "end_date", "mean_tracks", "change"])

    return tracks.mapInArrow(
        batches, "artist_name string, start_date date, end_date date, mean_tracks double, change double")
