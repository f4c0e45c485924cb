"""Day-first date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|[0-9]{4})\z"


def parse_date(text: Column | str) -> Column:
    """Parse ``d/m/yyyy``, ``d/m/yy`` (year 20yy) or ``yyyy-mm-dd``; return null for other formats and invalid dates.

    The string is rearranged and cast, so the result is independent of the session time zone and parser policy.
    """
    trimmed = F.trim(text)
    day = F.substring_index(trimmed, "/", 1)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    year = F.lpad(F.substring_index(trimmed, "/", -1), 4, "20")
    iso = F.when(
        trimmed.rlike(_DAY_FIRST_DATE_PATTERN), F.concat_ws("-", year, month, day)
    ).when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed)
    # Reject year 0: the cast accepts it, but it is not a valid calendar year.
    return F.when(~trimmed.contains("0000"), iso).try_cast("date")


def with_parsed_date(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the date column ``output_col``, evaluating the parser only once per row.

    A filter or inner join on a plain ``parse_date`` column pushes the expression down to the scan, which repeats the
    parsing for every scanned row.
    """
    return df.withColumn(output_col, F.explode(F.array(parse_date(input_col))))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def calendar_features(
    date: Column | str, legacy_weekday: bool = False
) -> dict[str, Column]:
    """Return year, month and weekday as string columns, e.g. 2021, August and Tuesday.

    ``legacy_weekday`` supports models trained on older tables, which derived the weekday from the month alone:
    it uses the first day of that month in 1900.
    """
    weekday_date = (
        F.make_date(F.lit(1900), F.month(date), F.lit(1)) if legacy_weekday else date
    )
    return {
        "year": F.year(date).cast("string"),
        "month": F.date_format(date, "MMMM"),
        "weekday": F.date_format(weekday_date, "EEEE"),
    }
