"""Frozen configuration: the inpatient instrument, unit aliases and goal eras.

Everything here is business vocabulary that the scoring and goal logic
depends on.  Operators take these objects as arguments so that a second
instrument or a later goal era is a new configuration, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Sentinels that encode goal levels in the goals table.
ALL_UNITS = "All Units"
ALL_SERVICE_LINES = "All Service Lines"
UNKNOWN = "Unknown"
OTHER = "Other"
WOMENS_AND_CHILDRENS = "Womens and Childrens"

# Key value meaning "none" (no account, no physician, no department).
NO_KEY = -1

# Survey attribute questions: they are stored as answers.
UNIT_QUESTION = 96
AGE_QUESTION = 4
ADJUSTED_SAMPLE_VARIABLE = "ADJSAMP"
NOT_INCLUDED = "NOT INCLUDED"

# Goal domain excluded from every score report.
UNREPORTED_DOMAIN = "Additional Questions About Your Care"

# Window and range defaults of the dashboard reports.
TRAILING_MONTHS = 24
DEFAULT_RANGE_START = date(2018, 7, 1)
CALENDAR_FIRST_DAY = date(2017, 7, 1)
CALENDAR_LAST_DAY = date(2022, 6, 30)
EVENT_TYPE = "Inpatient"


@dataclass(frozen=True)
class Scale:
    """One answer scale: the questions that use it and its top label(s)."""

    name: str
    questions: tuple[int, ...]
    top_labels: tuple[str, ...]


# Scales of the inpatient instrument and the top-box label(s) of each.
INPATIENT_SCALES: tuple[Scale, ...] = (
    Scale(
        "one_to_five",
        (1, 2, 37, 38, 84, 85, 86, 87, 88, 89, 90, 92, 93, 105, 106, 113, 126, 127,
         130, 136, 288, 482, 519, 521, 526, 1238),
        ("5",),
    ),
    Scale("zero_to_ten", (17,), ("9", "10-Best possible")),
    Scale(
        "frequency",
        (5, 6, 7, 11, 24, 27, 32, 33, 34, 99, 101, 108, 110, 112, 2412, 2414),
        ("Always",),
    ),
    Scale("recommend", (18,), ("Definitely Yes",)),
    Scale("agreement", (28, 29, 30), ("Strongly Agree",)),
    Scale("yes_no", (14, 16), ("Yes",)),
    Scale("age", (4,), ()),
)

# Five-step bands of the 0-10 question, worst first: (labels, band).
ZERO_TO_TEN_BANDS: tuple[tuple[tuple[str, ...], str], ...] = (
    (("0-Worst possible", "1", "2"), "Very Poor"),
    (("3", "4"), "Poor"),
    (("5", "6"), "Average"),
    (("7", "8"), "Good"),
    (("9", "10-Best possible"), "Very Good"),
)

# Five-step bands of every other question: label -> band.
DEFAULT_BANDS: tuple[tuple[str, str], ...] = (
    ("1", "Very Poor"),
    ("2", "Poor"),
    ("3", "Average"),
    ("4", "Good"),
    ("5", "Very Good"),
)

# Per-question goal-domain overrides used by the unit feed.
UNIT_GOAL_DOMAIN_OVERRIDES: tuple[tuple[int, str], ...] = (
    (7, "Quietness"),
    (6, "Cleanliness"),
    (2412, "Pain Management"),
    (2414, "Pain Management"),
)

# The service-line feed applies only the first two overrides.
SERVICE_LINE_GOAL_DOMAIN_OVERRIDES: tuple[tuple[int, str], ...] = (
    (7, "Quietness"),
    (6, "Cleanliness"),
)

# Survey unit codes folded into 'Other' (compared ignoring case).
UNIT_ALIASES_TO_OTHER: tuple[str, ...] = ("ADMT (Closed)", "ER", "ADMT", "MSIC", "MSICU")
# Survey unit codes renamed (compared ignoring case): code -> unit.
UNIT_RENAMES: tuple[tuple[str, str], ...] = (("NNICU", "NNIC"),)
# Unit codes relabelled for display only, after all lookups.
DISPLAY_UNIT_RENAMES: tuple[tuple[str, str], ...] = (("SHRTSTAY", "SSU"),)
# Survey unit that belongs to the women's and children's line whatever the mapping says.
OBSERVATION_UNIT = "obs"

# Goal-sheet label translations.
SHEET_SERVICE_LINE_RENAMES: tuple[tuple[str, str], ...] = (
    ("Women's (and Children's)", WOMENS_AND_CHILDRENS),
)
SHEET_DOMAIN_RENAMES: tuple[tuple[str, str], ...] = (
    ("Communication About Pain", "Pain Management"),
)
SHEET_PROGRAMME = "Inpatient"
SERVICE_CODE = "IN"


@dataclass(frozen=True)
class Instrument:
    """A survey instrument: service code, scales, bands and domain overrides."""

    service_code: str = SERVICE_CODE
    scales: tuple[Scale, ...] = INPATIENT_SCALES
    zero_to_ten_question: int = 17
    age_question: int = AGE_QUESTION
    goal_domain_overrides: tuple[tuple[int, str], ...] = UNIT_GOAL_DOMAIN_OVERRIDES

    @property
    def questions(self) -> tuple[int, ...]:
        keys = sorted({q for s in self.scales for q in s.questions})
        return tuple(keys)

    def with_overrides(self, overrides: tuple[tuple[int, str], ...]) -> "Instrument":
        return Instrument(
            self.service_code, self.scales, self.zero_to_ten_question,
            self.age_question, overrides,
        )


INPATIENT = Instrument()
INPATIENT_SERVICE_LINE = INPATIENT.with_overrides(SERVICE_LINE_GOAL_DOMAIN_OVERRIDES)


@dataclass(frozen=True)
class GoalEras:
    """Which leaf key the goals of a fiscal year use.

    Years up to ``last_unit_year`` key leaf goals on the goal-sheet unit
    (sentinel ``All Units`` in the unit column); later years key them on
    the department id (sentinel in the department column).
    ``first_year``/``last_year`` bound the years that receive goals;
    ``None`` leaves that side open.
    """

    first_year: int | None = 2018
    last_year: int | None = 2020
    last_unit_year: int = 2019

    def covers(self, year_col):
        cond = None
        if self.first_year is not None:
            cond = year_col >= self.first_year
        if self.last_year is not None:
            c = year_col <= self.last_year
            cond = c if cond is None else cond & c
        return cond


# Reports fixed to FY2018-2020, and those that take every year with goals.
FEED_ERAS = GoalEras()
OPEN_ERAS = GoalEras(first_year=2018, last_year=None)
