"""Defaults shared by the jobs: the workload constants of the risk pipeline."""

from __future__ import annotations

import datetime as _dt

DEFAULT_AS_OF = _dt.date(2025, 12, 31)
DEFAULT_ZONE = "Asia/Seoul"

# Trailing window kept for a run, and the extra days read before it to warm up
# the rolling statistics.
LOOKBACK_DAYS = 30
WARMUP_DAYS = 10
VOLATILITY_ROWS = 7

# Reviews count towards sentiment from the two requested feeds, after an hour of play.
REVIEW_LANGUAGES = ("english", "korean")
MIN_PLAYTIME_MINUTES = 60

# Review windows: launch day to +3, and a patch's local day -3 to +3.
LAUNCH_WINDOW_DAYS = (0, 3)
PATCH_WINDOW_DAYS = (-3, 3)

# Moving-average spans for daily return and review negativity.
RETURN_SPAN = 5
NEGATIVITY_SPAN = 3

# Prediction target: a fall of at least 2% within the next three weekday closes.
HORIZON_ROWS = 3
DROP_FRACTION = 0.02
F_BETA = 0.7

# The event name written into the trend table.
TREND_EVENT = "Recent 30 Days"
