"""Expressions for payment time, a 1-based count of elapsed hours that is not tied to a calendar date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24


def day_number(step: ColumnOrName) -> Column:
    """Return the 1-based day of an elapsed hour. Division truncates, so an out-of-range hour 0 maps to day 1."""
    return F.call_function("div", as_column(step) - 1, F.lit(HOURS_PER_DAY)) + 1


def hour_of_day(step: ColumnOrName) -> Column:
    """Return the hour of day (0 to 23) of an elapsed hour. An out-of-range hour 0 maps to -1."""
    return (as_column(step) - 1) % HOURS_PER_DAY


def relative_time(step: ColumnOrName) -> dict[str, Column]:
    """Return the ``day_number`` and ``hour_of_day`` expressions as a dict for ``withColumns``."""
    return {"day_number": day_number(step), "hour_of_day": hour_of_day(step)}


def window_starts(step: ColumnOrName, length: int, slide: int) -> Column:
    """Return the start hours of all windows containing ``step``. Windows start every ``slide`` hours, aligned to hour 1."""
    if not 0 < slide <= length or length % slide:
        raise ValueError("the window length must be a positive multiple of the slide")
    step = as_column(step)
    latest_start = step - F.pmod(step - 1, F.lit(slide))
    return F.array(*[latest_start - offset for offset in range(0, length, slide)])
