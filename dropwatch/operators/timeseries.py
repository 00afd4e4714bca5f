"""Per-company window operators over weekday series ordered by date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.settings import DROP_FRACTION, HORIZON_ROWS, VOLATILITY_ROWS


def series_window(key: str = "company", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def daily_return(close: Column, w: Window | None = None) -> Column:
    """(close / previous close - 1) * 100; null on the first row, on a null close or a zero previous close."""
    w = w or series_window()
    return (F.try_divide(close, F.lag(close).over(w)) - 1) * 100


def rolling_volatility(ret: Column, rows: int = VOLATILITY_ROWS, w: Window | None = None) -> Column:
    """Sample standard deviation of the last ``rows`` rows; null unless all of them are non-null."""
    frame = (w or series_window()).rowsBetween(-(rows - 1), Window.currentRow)
    return F.when(F.count(ret).over(frame) == rows, F.stddev_samp(ret).over(frame))


def fill_forward(c: Column, w: Window | None = None) -> Column:
    frame = (w or series_window()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(c, ignorenulls=True).over(frame)


def fill_both_ways(c: Column, w: Window | None = None) -> Column:
    """Last earlier non-null, else the first later one, else 0.

    Only leading nulls survive the forward fill, so the backward part is the first
    non-null of the whole ordered partition: one sort serves both.
    """
    w = w or series_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(fill_forward(c, w), F.first(c, ignorenulls=True).over(whole), F.lit(0.0))


def safe_pct_change(c: Column, w: Window | None = None) -> Column:
    """x / previous - 1 as a fraction; the first row, 0/0 and x/0 give 0."""
    return F.coalesce(F.try_divide(c, F.lag(c).over(w or series_window())) - 1, F.lit(0.0))


def forward_min(close: Column, rows: int = HORIZON_ROWS, w: Window | None = None) -> tuple[Column, Column, Column]:
    """Minimum, non-null count and row count of the next ``rows`` rows."""
    frame = (w or series_window()).rowsBetween(1, rows)
    return F.min(close).over(frame), F.count(close).over(frame), F.count(F.lit(1)).over(frame)


def forward_drop_label(close: Column, rows: int = HORIZON_ROWS, drop: float = DROP_FRACTION,
                       w: Window | None = None) -> tuple[Column, Column]:
    """(min of the next ``rows`` closes, label).

    label = 1 when that minimum is <= (1 - drop) * close, else 0; null when fewer than
    ``rows`` rows follow, when close is null or 0, or when a following close is null.
    """
    nxt, non_null, present = forward_min(close, rows, w)
    valid = (present == rows) & (non_null == rows) & close.isNotNull() & (close != 0)
    label = F.when(valid, F.when(nxt <= (1 - drop) * close, 1).otherwise(0)).cast("int")
    return F.when(present == rows, nxt), label


def ewma_bounded(c: Column, span: int, w: Window | None = None) -> Column:
    """Recursive moving average y0 = x0, yt = (1-a)*y(t-1) + a*xt with a = 2/(span+1).

    Evaluated JVM-side by folding the running list of values, which is quadratic in
    the series length: meant for series of bounded length such as one run's trimmed
    window (at most a few dozen weekdays). Nulls must be filled first.
    """
    alpha = 2.0 / (span + 1)
    frame = (w or series_window()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = F.collect_list(c).over(frame)
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
        F.element_at(values, 1).cast("double"),
        lambda acc, x: acc * (1 - alpha) + x * alpha)


def ewma_by_company(df: DataFrame, columns: dict[str, tuple[str, int]], key: str = "company",
                    order: str = "date") -> DataFrame:
    """Add recursive moving averages over each company's full history.

    ``columns`` maps an output name to (input column, span of at least 2). Nulls must be filled first.

    A series is cut into blocks. Within one, the average is a running sum of values weighted by powers of
    ``d = 1 - a``, which stay small enough for a double. What came before fades to less than a double can
    hold over a block, so all that a block needs of the past is where the one before it ended. Every
    window shares the exchange on ``key``, and the work grows with the rows alone.
    """
    fade = {name: 1 - 2.0 / (span + 1) for name, (_, span) in columns.items()}
    block = math.ceil(45 / -math.log(max(fade.values())))
    w = series_window(key, order)
    place = df.withColumn("_n", F.row_number().over(w) - 1)
    place = place.withColumn("_block", F.floor(F.col("_n") / block)).withColumn("_at", F.col("_n") % block)
    running = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    for name, (source, _) in columns.items():
        d, x = fade[name], F.col(source).cast("double")
        share = F.when(F.col("_n") == 0, x).otherwise(x * (1 - d))
        place = place.withColumn(name, F.sum(share * F.pow(F.lit(d), -F.col("_at"))).over(running) * F.pow(F.lit(d), "_at"))
    for name, d in fade.items():
        end = F.last(F.when(F.col("_at") == block - 1, F.col(name)), ignorenulls=True).over(before)
        place = place.withColumn(name, F.col(name) + F.coalesce(end * F.pow(F.lit(d), F.col("_at") + 1), F.lit(0.0)))
    return place.drop("_n", "_block", "_at")
