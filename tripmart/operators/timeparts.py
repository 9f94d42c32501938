"""Calendar helpers over trip timestamps and landing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder naming of landing files: yellow_tripdata_<yyyy>-<mm>/<file>.
FOLDER_PATTERN = r"yellow_tripdata_([0-9]{4})-([0-9]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(ts) -> Column:
    """'yyyy-MM' of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def folder_year(path) -> Column:
    return F.regexp_extract(_col(path), FOLDER_PATTERN, 1).try_cast("int")


def folder_month(path) -> Column:
    return F.regexp_extract(_col(path), FOLDER_PATTERN, 2).try_cast("int")


def folder_month_text(path) -> Column:
    """'YYYY-MM' named by the landing folder of a file path, NULL when absent."""
    y = F.regexp_extract(_col(path), FOLDER_PATTERN, 1)
    m = F.regexp_extract(_col(path), FOLDER_PATTERN, 2)
    return F.when(y != "", F.concat(y, F.lit("-"), m))


def folder_month_start(path) -> Column:
    """First instant (timestamp_ntz) of the month named by the file's folder."""
    return F.make_timestamp_ntz(folder_year(path), folder_month(path), F.lit(1),
                                F.lit(0), F.lit(0), F.lit(0))


def minutes_between(start, end) -> Column:
    """(end - start) in minutes as a double; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 60e6


def hours_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 3600e6


def hour_start(ts) -> Column:
    """The clock hour of a timestamp_ntz, whatever the session's time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def iso_weekday(ts) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(ts)) + 1
