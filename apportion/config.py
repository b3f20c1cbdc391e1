"""Run settings for the claims allocation and coverage impact jobs.

Operators take their constants as arguments; this module bundles one
consistent set of them (a *preset*) so that a whole run can be described
by a single frozen value and changed in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Census industry code ranges (inclusive) mapped to two-digit NAICS sectors,
# in code order: (low, high, sector).
INDUSTRY_SECTOR_RANGES: tuple[tuple[int, int, str], ...] = (
    (170, 290, "11"),
    (370, 490, "21"),
    (570, 690, "22"),
    (770, 770, "23"),
    (1070, 3990, "31-33"),
    (4070, 4590, "42"),
    (4670, 5790, "44-45"),
    (6070, 6390, "48-49"),
    (6470, 6780, "51"),
    (6870, 6990, "52"),
    (7070, 7190, "53"),
    (7270, 7490, "54"),
    (7570, 7570, "55"),
    (7580, 7790, "56"),
    (7860, 7890, "61"),
    (7970, 8470, "62"),
    (8560, 8590, "71"),
    (8660, 8690, "72"),
    (8770, 9290, "81"),
    (9370, 9890, "92"),
)


def saturdays(first: date, last: date) -> tuple[date, ...]:
    """Every seventh day from ``first`` through ``last`` inclusive."""
    out = []
    d = first
    while d <= last:
        out.append(d)
        d += timedelta(days=7)
    return tuple(out)


@dataclass(frozen=True)
class Preset:
    """Constants of one allocation and impact run.

    The defaults describe a 2020 spring run over geographies with invented
    codes; ``UNITED_STATES`` has the real ones. Headlines from the week
    ending 14 March, donor detail through 2 May carried forward to the
    advance release week of 23 May, and cumulation from 21 March.
    """

    # survey universe: adults or armed forces with an industry who worked
    # as private or government employees
    person_types: tuple[int, ...] = (2, 3)
    worker_classes: tuple[int, ...] = (1, 2)
    outcome_column: str = "hi"
    outcome_value: int = 1
    weight_column: str = "marsupwt"
    sector_ranges: tuple[tuple[int, int, str], ...] = INDUSTRY_SECTOR_RANGES

    # weekly headline series
    headline_components: tuple[str, ...] = ("c3", "c7")
    first_week: date = date(2020, 3, 14)
    last_reported_week: date = date(2020, 5, 16)

    # advance release appended as one more week
    release_column: str = "initialclaims_may23"
    release_week: date = date(2020, 5, 23)

    # second-programme supplement: wide column -> week it belongs to
    supplement_weeks: tuple[tuple[str, date], ...] = (
        ("may2_pua_claims", date(2020, 5, 2)),
        ("may9_pua_claims", date(2020, 5, 9)),
    )

    # donor panel: weeks with usable detail and geographies left out
    # (geography 2 stops early, geography 4 reports coarse codes)
    donor_start: date = date(2020, 3, 14)
    donor_end: date = date(2020, 5, 2)
    excluded_donors: tuple[int, ...] = (2, 4)

    # rates of the last donor week reused for the weeks after it
    carry_anchor: date = date(2020, 5, 2)
    carry_targets: tuple[date, ...] = (date(2020, 5, 9), date(2020, 5, 16), date(2020, 5, 23))

    # geography 5 reports utilities and construction as one code
    combined_geo: int = 5
    combined_code: str = "22-23"
    combined_parts: tuple[tuple[str, str], ...] = (("22", "Utilities"), ("23", "Construction"))

    # impact tables
    first_cumulated_week: date = date(2020, 3, 21)
    total_label: str = "All industries"
    # geography shown under a display name: (code, template for its name)
    display_alias: tuple[int, str] = (1, "The {}")
    # respondents at which a geography's own sector coverage rate and the
    # national rate weigh the same
    local_rate_even_respondents: int = 30

    # data-quality checks
    balance_tolerance: float = 1e-6
    late_after_days: int = 8
    # how long a stream keeps waiting for a week's late rows
    stream_lateness: str = "70 days"
    # random groups a streamed row's copies are spread over before they meet
    stream_copy_groups: int = 16

    @property
    def modelled_weeks(self) -> tuple[date, ...]:
        """Saturdays from the first headline week to the release week."""
        return saturdays(self.first_week, self.release_week)


DEFAULT = Preset()

# The same run over the states by their FIPS codes: Wyoming and New Mexico
# report no usable detail, New York reports utilities and construction as
# one sector, and the Virgin Islands are shown without their prefix.
UNITED_STATES = Preset(excluded_donors=(56, 35), combined_geo=36, display_alias=(78, "Virgin Islands"))
