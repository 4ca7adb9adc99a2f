"""Column expressions for business categories, cities and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    when,
)

RESTAURANT_CATEGORY = "Restaurants"


def has_category(categories: Column, category: str = RESTAURANT_CATEGORY) -> Column:
    """Check for a category by case-sensitive substring match, so ``Pop-Up Restaurants`` matches ``Restaurants``."""
    return categories.contains(category)


def parse_categories(categories: Column) -> Column:
    """Split a comma-separated string into distinct, non-empty categories."""
    return array_distinct(array_remove(split(categories, ","), ""))


def city_key(city: Column) -> Column:
    """Normalize a city for matching by lowercasing it and removing spaces. Return null for a blank city."""
    without_spaces = replace(city, lit(" "), lit(""))
    return when(without_spaces != "", lower(without_spaces))


def name_key(name: Column) -> Column:
    """Normalize a name to its lowercase ASCII letters and digits. Return null if it has none."""
    return nullif(lower(regexp_replace(name, r"\P{Alnum}+", "")), lit(""))
