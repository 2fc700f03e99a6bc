"""Dates of the current reporting cycle, used by the predefined queries. The jobs themselves accept any date."""

from datetime import date, timedelta

# The source extract is a snapshot as of the end of this day; the change feed covers the next six months.
EXTRACT_DAY = date(2025, 6, 30)
FEED_FIRST_DAY = date(2025, 7, 1)
FEED_LAST_DAY = date(2025, 12, 31)
FEED_MONTH_ENDS = [
    *(date(2025, month, 1) - timedelta(1) for month in range(8, 13)),
    FEED_LAST_DAY,
]

# Train/test split dates: models are trained on earlier data and evaluated on later data.
MODEL_CUTOFF = date(2025, 1, 1)
FORECAST_START = date(2025, 4, 7)
RECOMMENDATION_CUTOFF = date(2024, 7, 1)
