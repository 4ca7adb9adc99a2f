"""Parse and aggregate check-in maps, which are serialized as strings such as ``{u'9-5': 1, u'23-0': 12}``.

An entry ``'H-D': N`` represents N check-ins during hour H of weekday D, where 0 is Sunday. Each map is
stored in a single row, so totals are computed per row without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from platepick.functions.arrays import bind

WEEKDAYS = 7
HOURS = 24
MAX_COUNT = 999_999_999

SLOT_PATTERN = "(?:1?[0-9]|2[0-3])-[0-6]"
_ENTRY_PATTERN = f"'{SLOT_PATTERN}': [0-9]{{1,9}}(?![0-9])"
_WELL_FORMED_PATTERN = rf"\A\{{(?:u?{_ENTRY_PATTERN}(?:, u?{_ENTRY_PATTERN})*+)?\}}\z"


def is_weekday(weekday: Column) -> Column:
    """Return whether the value is a valid day-of-week index (0-6)."""
    return weekday.between(0, WEEKDAYS - 1)


def entries(printed: Column) -> Column:
    """Parse a serialized map into ``array<struct<weekday, hour, checkins>>``, ignoring anything but valid entries."""

    def parse_entry(entry: Column) -> Column:
        return struct(
            substring(substring_index(entry, "-", -1), 1, 1)
            .cast("int")
            .alias("weekday"),
            substring(substring_index(entry, "-", 1), 2, 2).cast("int").alias("hour"),
            substring_index(entry, " ", -1).cast("bigint").alias("checkins"),
        )

    matches = regexp_extract_all(coalesce(printed, lit("")), lit(_ENTRY_PATTERN), 0)
    return transform(matches, parse_entry)


def map_status(printed: Column) -> Column:
    """Classify a serialized map as ``missing`` (null), ``intact``, or ``damaged`` (truncated or malformed)."""
    status = when(printed.rlike(_WELL_FORMED_PATTERN), "intact").otherwise("damaged")
    return when(printed.isNull(), "missing").otherwise(status)


def _total(some_entries: Column) -> Column:
    initial_value = lit(None).cast("bigint")
    return aggregate(
        some_entries, initial_value, lambda acc, entry: zeroifnull(acc) + entry.checkins
    )


def _group_entries(some_entries: Column, field: str, num_groups: int) -> Column:
    group_keys = sequence(lit(0), lit(num_groups - 1))
    return bind(
        some_entries,
        lambda items: transform(
            group_keys, lambda key: F.filter(items, lambda entry: entry[field] == key)
        ),
    )


def total_checkins(printed: Column) -> Column:
    """Return the total check-in count, or null if the map has no entries."""
    return _total(entries(printed))


def weekday_totals(printed: Column) -> Column:
    """Return an array of seven check-in totals, one per weekday. Weekdays with no entries are null rather than 0."""
    return transform(_group_entries(entries(printed), "weekday", WEEKDAYS), _total)


def hourly_totals(printed: Column) -> Column:
    """Return a 7x24 nested array of check-in totals, indexed by weekday and hour. Slots with no entries are null."""
    entries_by_day = _group_entries(entries(printed), "weekday", WEEKDAYS)
    return transform(
        entries_by_day,
        lambda day: transform(_group_entries(day, "hour", HOURS), _total),
    )
