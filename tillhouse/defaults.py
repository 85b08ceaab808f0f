"""Default dates for named queries, fixed so that results are reproducible."""

from datetime import date

# As-of date for age, recency and stock cover calculations.
REPORTING_DATE = date(2025, 1, 1)

# Cutoff date: a backfill's initial load ends here, and models are evaluated on the data that follows.
HALF_YEAR_START = date(2024, 7, 1)
