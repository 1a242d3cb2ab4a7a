"""Default settings shared across jobs."""

from datetime import datetime

from fleetlens.functions.times import Period

# Default time arguments for jobs called from Python. Jobs never read the system clock, so reruns are
# deterministic. The CLI has no default times: a scheduled run must pass them explicitly (``--as-of now``).
AS_OF = datetime(2024, 1, 31)
WORKING_DAY = (datetime(2024, 1, 30, 8, 30), datetime(2024, 1, 30, 18, 15))
MORNING = Period(datetime(2024, 1, 30), datetime(2024, 1, 30, 12))
AFTERNOON = Period(MORNING.stop, AS_OF)
LAST_WEEK = Period(datetime(2024, 1, 24), AS_OF)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Line prefix that distinguishes records from other terminal output.
RECORD_MARKER = "|"
