"""Helpers for column names that come from source data, such as CSV headers and JSON keys."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CASE_VARIANT_SUFFIX = "~spelling"


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a reference to the column `name`, treating special characters literally."""
    return F.col(quoted(name))


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Map distinct source names to column names that are unique regardless of case.

    Spark and most databases reject columns that differ only in case. The lowercase variant (or the first, if none is
    lowercase) keeps its name. The others get a numbered suffix, which `restore_column_name` removes.
    """
    counts, name_map = Counter(), {}
    for name in sorted(names, key=lambda name: name != name.lower()):
        counts[name.lower()] += 1
        name_map[name] = (
            name
            if counts[name.lower()] == 1
            else f"{name}{_CASE_VARIANT_SUFFIX}{counts[name.lower()]}"
        )
    return [name_map[name] for name in names]


def restore_column_name(column: str) -> str:
    """Return the source name by stripping any suffix added by `disambiguate_column_names`."""
    return re.sub(rf"{_CASE_VARIANT_SUFFIX}\d+\Z", "", column)
