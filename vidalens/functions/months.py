"""Calendar months as consecutive integer indexes, for cheap grouping, comparison and iteration."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, last_day, lit, year


def month_index(date_col: Column) -> Column:
    """Return the number of months since January of year 0."""
    return year(date_col) * 12 + F.month(date_col) - 1


def month_index_from_date(day: date) -> int:
    """Return the ``month_index`` of a Python date."""
    return day.year * 12 + day.month - 1


def month_end(month: Column) -> Column:
    """Return the last day of the month with the given index."""
    epoch = date(1970, 1, 1)
    return last_day(
        add_months(lit(epoch), (month - month_index_from_date(epoch)).cast("int"))
    )
