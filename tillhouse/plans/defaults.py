"""Default date parameters for jobs.

No job reads the system clock, so reruns are deterministic. These defaults are for the reporting
period that closed on 30 June 2025; the CLI requires explicit dates.
"""

from datetime import date, datetime

REPORT_DATE = date(2025, 7, 1)
REPORT_TIME = datetime(2025, 7, 1, 8)
YEAR_START = datetime(2025, 1, 1)

# Timestamps of the competitor price snapshots, taken at the start of each quarter.
SNAPSHOT_TIMES = (
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
    datetime(2025, 7, 1),
)

# Train/test cutoffs: models train on earlier data and are evaluated on the rest of the period.
LAST_FOUR_WEEKS = date(2025, 6, 3)
LAST_QUARTER = date(2025, 4, 1)
LAST_HALF_YEAR = date(2025, 1, 1)
