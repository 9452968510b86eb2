"""Event-time windows for batch and streaming DataFrames alike.

Windows are half-open and aligned to the epoch; a row falls in
``size / slide`` sliding windows. Windows without rows produce nothing.
An optional watermark bounds the state a streaming aggregation keeps; it is
off by default, so no late row is dropped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_durations(size: str, slide: str | None = None) -> None:
    """Require ``0 < slide <= size``."""
    s = pd.Timedelta(size)
    d = pd.Timedelta(slide) if slide else s
    if not (pd.Timedelta(0) < d <= s):
        raise ValueError(f"window slide {slide} must be positive and at most the size {size}")


def _window(ts: str, size: str, slide: str | None):
    check_durations(size, slide)
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_rows(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Every row once per window containing it, tagged with ``window_start``
    and ``window_end``."""
    w = _window(ts, size, slide)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), "*")


def window_counts(df: DataFrame, ts: str, size: str, slide: str | None = None, by=(), out: str = "count",
                  watermark: str | None = None) -> DataFrame:
    """Rows per (window, by...). With ``watermark`` a streaming query may
    drop state of windows older than the watermark (and rows later than it)."""
    if watermark:
        df = df.withWatermark(ts, watermark)
    agg = df.groupBy(_window(ts, size, slide).alias("_w"), *by).agg(F.count(F.lit(1)).alias(out))
    return agg.select(F.col("_w.start").alias("window_start"), *by, out)
