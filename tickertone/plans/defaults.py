"""Default values for job parameters.

Reports never read the system clock, so they can be rerun for any past date. The dates and tickers
below are only examples for trying out a job; the CLI requires explicit values.
"""

from datetime import date, datetime

TODAY = date(2024, 4, 3)
WEEK_START = datetime(2024, 3, 27)
TICKER = "ZQVO"
CALENDAR_TICKERS = ("ZQVO", "QXLM", "JVRK")
# Persisted models are trained on data before this date.
TRAINING_CUTOFF = date(2024, 3, 18)
EXAMPLES = (TODAY, WEEK_START, TICKER, CALENDAR_TICKERS, TRAINING_CUTOFF)

CALENDAR_DAYS = 30
CLOUD_WORDS = 200
