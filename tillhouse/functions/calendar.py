"""The calendar dimension, as a table and as expressions over `date_key`.

Every date attribute can be derived from the key, so reports compute the attributes they need
instead of joining the calendar table. This avoids a shuffle or broadcast and lets Spark push the
year range filter down to the Parquet scan. The stored table is built from the same expressions,
so the two stay consistent.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, split_part, when

from tillhouse.functions.dates import date_key, to_date_key

# The chain's public holidays as (month, day, name); they fall on the same date every year.
HOLIDAYS = (
    (1, 1, "Año Nuevo"),
    (5, 1, "Día del Trabajo"),
    (12, 6, "Independencia de Quito"),
    (12, 25, "Navidad"),
)

# Month names from January and weekday names from Sunday, by locale.
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "es": "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre "
    "Diciembre",
}
WEEKDAY_NAMES = {
    "en": "Sunday Monday Tuesday Wednesday Thursday Friday Saturday",
    "es": "Domingo Lunes Martes Miércoles Jueves Viernes Sábado",
}

_YEAR = "int(date_key div 10000)"
_MONTH = "int(date_key div 100 % 100)"
_DAY = "date_key % 100"
_QUARTER = f"int(({_MONTH} + 2) div 3)"
_IS_LEAP_YEAR = f"{_YEAR} % 4 = 0 AND ({_YEAR} % 100 != 0 OR {_YEAR} % 400 = 0)"
_DAYS_IN_MONTH = (
    f"CASE WHEN {_MONTH} = 2 THEN if({_IS_LEAP_YEAR}, 29, 28)"
    f" WHEN {_MONTH} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
)
_IS_VALID_DATE = (
    f"{_MONTH} >= 1 AND {_MONTH} <= 12 AND {_DAY} >= 1 AND {_DAY} <= {_DAYS_IN_MONTH}"
)

# Offset from January 1, since make_date would fail on an invalid key such as 20240230. That matters
# because Spark may evaluate a join's null check on the date before the calendar filter.
_DATE = f"date_add(add_months(make_date({_YEAR}, 1, 1), {_MONTH} - 1), {_DAY} - 1)"

_ATTRIBUTE_EXPRS = {
    "date": _DATE,
    "day": _DAY,
    "month": _MONTH,
    "year": _YEAR,
    "quarter": _QUARTER,
    "half": f"if({_MONTH} <= 6, 1, 2)",
    "weekday": f"dayofweek({_DATE})",
    "is_weekend": f"dayofweek({_DATE}) IN (1, 7)",
    "is_month_end": f"{_DAY} = {_DAYS_IN_MONTH}",
    "is_year_end": "date_key % 10000 = 1231",
    "iso_week": f"weekofyear({_DATE})",
}


def day_attribute(name: str) -> Column:
    """Derive a calendar attribute from `date_key`, assuming a valid date. Sunday is weekday 1."""
    return expr(_ATTRIBUTE_EXPRS[name])


def filter_calendar_attributes(names: Iterable[str]) -> list[str]:
    """Return the entries of `names` that are calendar attributes."""
    return [name for name in names if name in _ATTRIBUTE_EXPRS]


def with_day_attributes(df: DataFrame, *names: str) -> DataFrame:
    """Add calendar attributes, such as "year" or "date", to a DataFrame with a `date_key`."""
    return (
        df.withColumns({name: day_attribute(name) for name in names}) if names else df
    )


def _nth_word(words: str, position_col: str) -> Column:
    return split_part(lit(words), lit(" "), position_col)


@dataclass(frozen=True)
class Calendar:
    """A warehouse's calendar. Facts dated outside it are excluded from reports by period."""

    start_year: int = 2020
    end_year: int = 2030
    holidays: tuple[tuple[int, int, str], ...] = HOLIDAYS
    locale: str = "en"

    def __post_init__(self) -> None:
        if self.start_year > self.end_year:
            raise ValueError(
                f"the calendar starts in {self.start_year}, after {self.end_year}"
            )
        if self.locale not in MONTH_NAMES:
            raise ValueError(
                f"unknown locale {self.locale!r}; choose from {sorted(MONTH_NAMES)}"
            )

    @property
    def first_day(self) -> date:
        return date(self.start_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.end_year, 12, 31)

    def _key_range(self, first: date | None, last: date | None) -> tuple[int, int]:
        return (
            to_date_key(max(self.first_day, first or self.first_day)),
            to_date_key(min(self.last_day, last or self.last_day)),
        )

    def contains(self, first: date | None = None, last: date | None = None) -> Column:
        """Check that `date_key` is a valid calendar date from `first` to `last`, inclusive."""
        min_key, max_key = self._key_range(first, last)
        return expr(
            f"date_key >= {min_key} AND date_key <= {max_key} AND {_IS_VALID_DATE}"
        )

    def restrict(
        self,
        df: DataFrame,
        *attributes: str,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Filter to calendar dates and add `attributes`, like an inner join to the calendar."""
        if "year_month" in df.columns:
            # Spark cannot prune monthly partitions from a filter on date_key alone.
            min_key, max_key = self._key_range(first, last)
            df = df.filter(
                f"year_month >= {min_key // 100} AND year_month <= {max_key // 100}"
            )
        return with_day_attributes(df.filter(self.contains(first, last)), *attributes)

    def month_name(self) -> Column:
        """Return the localized name for the `month` column."""
        return _nth_word(MONTH_NAMES[self.locale], "month").alias("month_name")

    def weekday_name(self) -> Column:
        """Return the localized name for the `weekday` column."""
        return _nth_word(WEEKDAY_NAMES[self.locale], "weekday").alias("weekday_name")

    def quarter_name(self) -> Column:
        """Return the label, T1 to T4, for the `quarter` column."""
        return expr("concat('T', quarter) AS quarter_name")

    def holiday_name(self) -> Column:
        """Return the holiday name for `date_key`, or null if it is not a holiday."""
        month_and_day = expr("date_key % 10000")
        holiday_cases = [
            when(month_and_day == month * 100 + day, name)
            for month, day, name in self.holidays
        ]
        return coalesce(*holiday_cases, expr("string(NULL)")).alias("holiday_name")

    def days(self, spark: SparkSession) -> DataFrame:
        """Build one row per day with all attributes. `year` is the calendar year, not ISO year."""
        date_keys_df = (
            spark.range((self.last_day - self.first_day).days + 1, numPartitions=1)
            .selectExpr(f"date_add(DATE '{self.first_day}', int(id)) AS day")
            .select(date_key("day").alias("date_key"))
        )
        return with_day_attributes(date_keys_df, *_ATTRIBUTE_EXPRS).select(
            "*",
            self.weekday_name(),
            self.month_name(),
            self.quarter_name(),
            self.holiday_name(),
            self.holiday_name().isNotNull().alias("is_holiday"),
        )
