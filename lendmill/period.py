"""The default reporting period for queries. No job reads the system clock."""

from datetime import date, datetime

FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2025, 12, 1)
AS_OF = datetime(2026, 1, 1)

# Customer master snapshot times within the period, and the mid-year as-of dates used by audits.
SNAPSHOT_TIMES = (
    datetime(2024, 2, 1),
    datetime(2024, 6, 15),
    datetime(2025, 3, 1),
    AS_OF,
)
AUDIT_TIMES = (datetime(2024, 6, 15), datetime(2025, 6, 15))
