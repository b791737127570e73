"""Default site and time parameters for plans. All times are UTC."""

from datetime import date, datetime

SITE = "https://app.example"

# Start of the history dashboard and of the test split for request models.
CUTOFF = datetime(2025, 1, 23, 21, 0)

# The live dashboard shows the calendar minute containing this timestamp.
AS_OF = datetime(2025, 1, 23, 21, 0, 45)

# Replayed jobs that skip the backlog start at FIRST_START; all replayed jobs restart at RESTART.
FIRST_START = datetime(2025, 1, 23, 18, 0)
RESTART = datetime(2025, 1, 24, 0, 0)

# Streaming latency thresholds are computed from requests before this timestamp.
BASELINE_END = datetime(2025, 1, 23, 12, 0)

# Date range for lake reads, and the oldest date a lake retains.
FIRST_DATE = date(2025, 1, 23)
LAST_DATE = date(2025, 1, 24)
KEEP_FROM = date(2025, 1, 20)

FORECAST_DATE = date(2025, 1, 24)

# Labels at or after these timestamps are held out of training.
INCIDENT_TEST_FROM = datetime(2025, 1, 23, 0, 0)
BOT_TEST_FROM = datetime(2025, 1, 27, 0, 0)

# Plans load days of traffic at once, so their tables use coarse partitions to avoid small files.
# Live streaming jobs use each table's own, finer default.
BULK_GRAIN = "day"

# Simulated clock ticks for the live dashboard replay. True means the topic has delivered all
# messages up to that tick; False simulates an outage.
CLOCK_TICKS = {
    datetime(2025, 1, 23, 21, 0, 40): True,
    datetime(2025, 1, 23, 21, 0, 50): False,
    datetime(2025, 1, 23, 21, 1, 0): False,
    datetime(2025, 1, 23, 21, 1, 10): True,
    datetime(2025, 1, 25, 6, 0, 0): True,
}
