"""Parsers that convert raw strings to typed values.

Spark's casts accept input that the source feeds disallow, such as a bare year as a date, tabs around a number or
non-ASCII digits, so each parser validates its input. Results do not depend on the session's ANSI mode.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for amounts (prices, rates and scores) and coordinates.
AMOUNT_TYPE = "decimal(18,6)"
DEGREES_TYPE = "decimal(21,18)"

# Source feed literals for boolean true and "not applicable".
TRUE_FLAG = "t"
NOT_APPLICABLE = "N/A"

_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"

# Matches zero or underflowing values with long exponents, which the decimal cast rejects or takes minutes to process.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A[+-]?(?:(?:0++\.?0*+|\.0++)[eE]\+?\d++|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{4,})\z"
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def sentinel_to_null(text: Column, token: str = NOT_APPLICABLE) -> Column:
    """Replace exact matches of `token` with null."""
    return F.when(text != token, text)


def flag_or_false(text: Column) -> Column:
    """Return true for exactly `t` and false for anything else, including null."""
    return text.eqNullSafe(TRUE_FLAG)


def flag_or_null(text: Column) -> Column:
    """Return true for exactly `t`, null for null input and false otherwise."""
    return text == TRUE_FLAG


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def _has_numeric_ends(text: Column) -> Column:
    # Casts ignore leading and trailing control characters, which fall outside the ASCII range of signs, the decimal
    # point and digits. A range check is twice as fast as a regex match.
    return text.between("+", ":") & F.substring(text, -1, 1).between(".", "9")


def try_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    return F.when(_has_numeric_ends(F.trim(text)), text.try_cast(data_type))


def try_decimal(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse like `try_integer`, allowing a decimal point and exponent. Extra decimal places round half away from zero."""
    trimmed = F.trim(text)
    is_ascii = F.length(trimmed) == F.octet_length(trimmed)
    is_zero_or_underflow = (
        trimmed.contains("e") | trimmed.contains("E")
    ) & trimmed.rlike(_ZERO_OR_UNDERFLOW_PATTERN)
    value = F.when(is_zero_or_underflow, "0").otherwise(trimmed).try_cast(data_type)
    return F.when(_has_numeric_ends(trimmed) & is_ascii, value)


def try_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date. Return null for invalid dates and other formats."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


@dataclass(frozen=True)
class Parser:
    """A number or date parser that supports strict parsing, lenient parsing and validation.

    Characters in `symbols` are removed before `parse` runs. Unparseable input is malformed unless it equals
    `sentinel`, or is empty after symbol removal and `allows_empty` is set. Both cases are treated as null.
    """

    parse: Callable[[Column], Column]
    symbols: str = ""
    sentinel: str | None = None
    allows_empty: bool = False

    def __call__(self, text: Column, label: str = "value") -> Column:
        """Parse strictly. Malformed input fails the job with an error containing `label` and the raw value."""
        parse_error = F.raise_error(
            F.concat(F.lit(f"Malformed {label}: '"), text, F.lit("'"))
        )
        return F.coalesce(
            self.or_null(text), F.when(self.claims_value(text), parse_error)
        )

    def or_null(self, text: Column) -> Column:
        """Parse leniently, returning null for malformed input."""
        return self.parse(self._without_symbols(text))

    def rejects(self, text: Column) -> Column:
        """Return whether the input is malformed. The result is never null."""
        return self.claims_value(text) & self.or_null(text).isNull()

    def claims_value(self, text: Column) -> Column:
        """Return whether the input is neither null nor an accepted null marker. The result is never null."""
        has_value = text.isNotNull()
        if self.allows_empty:
            has_value &= self._without_symbols(text) != ""
        if self.sentinel is not None:
            has_value &= text != self.sentinel
        return has_value

    def optional(self) -> "Parser":
        """Return a copy of this parser that treats empty strings as null."""
        return replace(self, allows_empty=True)

    def _without_symbols(self, text: Column) -> Column:
        for symbol in self.symbols:
            text = F.replace(text, F.lit(symbol))
        return text


cast_integer = Parser(try_integer)
cast_id = Parser(partial(try_integer, data_type="bigint"))
cast_decimal = Parser(try_decimal)
cast_degrees = Parser(partial(try_decimal, data_type=DEGREES_TYPE))
cast_date = Parser(try_date)
# Currency amounts are formatted as "$1,250.00" and rates as "90%" (parsed as 90).
clean_money = Parser(try_decimal, symbols="$,", allows_empty=True)
clean_percent = Parser(
    try_decimal, symbols="%", sentinel=NOT_APPLICABLE, allows_empty=True
)
