"""Dotted category paths such as 'home.kitchen.kettle'. Empty levels count as levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_level(path: Column) -> Column:
    return F.substring_index(path, ".", 1)


def second_level(path: Column) -> Column:
    """Return the second level, or null if the path has only one."""
    return F.when(
        path.contains("."), F.substring_index(F.substring_index(path, ".", 2), ".", -1)
    )


def depth(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("."))) + 1


def path_prefixes(path: Column) -> Column:
    """Return the path prefix at each level, e.g. ['a', 'a.b'] for 'a.b'."""
    return F.transform(
        F.sequence(F.lit(1), depth(path)),
        lambda num_levels: F.call_function(
            "substring_index", path, F.lit("."), num_levels
        ),
    )
