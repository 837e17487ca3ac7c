"""Default parameters of the jobs when run without arguments.

The dashboard date: its trailing 25-month window (2018-01-01 to
2020-01-31) spans all three goal years of the feeds.  The goal load time
carries seconds so that rounding to the minute is visible.
"""

from __future__ import annotations

from datetime import date, datetime

AS_OF = date(2020, 1, 15)
LOAD_TIME = datetime(2020, 1, 15, 6, 29, 45)

# Summary window used by the response summary.
SUMMARY_START = date(2018, 7, 1)
SUMMARY_END = date(2019, 12, 31)

# Window of the goals-in-effect listings: fiscal year 2020.
IN_EFFECT_START = date(2019, 7, 1)
IN_EFFECT_END = date(2020, 6, 30)
