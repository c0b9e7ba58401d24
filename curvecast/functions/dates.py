"""Calendar Column expressions: date parsing, weekdays and week keys.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day 0 (the 1900 date system as exported by office suites).
SERIAL_EPOCH = "1899-12-30"

# French weekday names, Monday first, as the presence exports spell them.
WEEKDAY_NAMES_FR = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]

_DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """`d/M/yyyy` text (one or two digit day and month) to a date; anything else is NULL.

    Impossible dates such as 31/02/2022 become NULL instead of raising.
    """
    c = _col(c)
    return F.when(c.rlike(_DAY_FIRST_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def parse_iso_date(c: Column | str) -> Column:
    """`yyyy-MM-dd` text to a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def serial_to_date(c: Column | str) -> Column:
    """Spreadsheet serial day number to a date."""
    c = _col(c)
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), c.cast("int"))


def weekday_number(d: Column | str) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(_col(d))


def is_working_day(d: Column | str) -> Column:
    return weekday_number(d) < 5


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def weekday_name_fr(d: Column | str) -> Column:
    """French lower-case weekday name, NULL on Saturday and Sunday."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_FR[:5]])
    wd = weekday_number(d)
    return F.when(wd < 5, F.element_at(names, wd + 1))


def ordinal_week(d: Column | str) -> Column:
    """Seven-day blocks counted from 1 January: (day of year - 1) div 7 + 1."""
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def week_label(d: Column | str) -> Column:
    """`<calendar year> Sem <ordinal week>`, unpadded."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit(" Sem "), ordinal_week(d).cast("string"))


def iso_year(d: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def iso_week_key(d: Column | str) -> Column:
    """ISO year, '-', two-digit ISO week; 2023-01-01 gives '2022-52'."""
    return F.concat(iso_year(d).cast("string"), F.lit("-"), F.lpad(iso_week(d).cast("string"), 2, "0"))


def cyclic_sin(c: Column | str, period: float = 52.0) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * _col(c) / F.lit(float(period)))


def cyclic_cos(c: Column | str, period: float = 52.0) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * _col(c) / F.lit(float(period)))


def week_sin(d: Column | str) -> Column:
    """sin(2*pi*w/52) of the ordinal week of a date."""
    return cyclic_sin(ordinal_week(d))
