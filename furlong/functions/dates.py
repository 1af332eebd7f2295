"""Racing calendar helpers. Rosters are published on Thursdays for the following weekend's races."""

from calendar import SATURDAY, SUNDAY, THURSDAY
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range covered by the reports (inclusive), and the Thursday on which week 0 starts.
FIRST_DAY = date(2018, 8, 8)
LAST_DAY = date(2023, 12, 31)
FIRST_THURSDAY = date(2018, 8, 9)

# The five weekly reports, as (kind, weekday).
WEEKLY_REPORTS = (
    ("horse", THURSDAY),
    ("jockey", THURSDAY),
    ("trainer", THURSDAY),
    ("race", SATURDAY),
    ("race", SUNDAY),
)


def week_round(day: Column, anchor: date = FIRST_THURSDAY) -> Column:
    """Return the week number used to join races to their rosters; negative before ``anchor``."""
    return F.floor(F.datediff(day, F.lit(anchor)) / 7).cast("int")


def week_start_date(week: Column, anchor: date = FIRST_THURSDAY) -> Column:
    """Return the Thursday on which the given week starts."""
    return F.date_add(F.lit(anchor), week * 7)


def weekly_report_schedule(week: Column, anchor: date = FIRST_THURSDAY) -> Column:
    """Return an array of (``kind``, ``report_date``) structs, one per report in the week."""
    return F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.date_add(F.lit(anchor), week * 7 + (weekday - THURSDAY)).alias(
                    "report_date"
                ),
            )
            for kind, weekday in WEEKLY_REPORTS
        ]
    )


def age_days(day: Column, birth_date: Column) -> Column:
    """Return the age in days: 0 for a future birth date, null for a missing one."""
    return F.when(birth_date > day, 0).otherwise(F.datediff(day, birth_date))


def career_days(day: Column, debut_date: Column) -> Column:
    """Return the days since debut; negative for someone who is licensed but has not debuted."""
    return F.datediff(day, debut_date)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Extract the ``weekday`` (Monday is 0) and ``month`` from a date."""
    return {"weekday": F.weekday(day), "month": F.month(day)}
