"""JSON payload parsing and free-text normalization."""

import json
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.columns import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process to avoid collisions with input data.
_END_SENTINEL = secrets.token_hex(8)


def _parse_strict_json(
    text: Column, data_type: str, sentinel_value: dict | list
) -> Column:
    """Parse JSON as `data_type`, or return null. `sentinel_value` must have that type and contain `_END_SENTINEL`.

    `from_json` ignores anything after the first value. Wrapping the input in an array that ends with the sentinel
    makes trailing characters a parse error. `transform` allows the result to be validated without parsing it twice.
    """

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2)
            & F.get(parsed, 1).cast("string").contains(_END_SENTINEL),
            F.get(parsed, 0),
        )

    wrapped = F.concat(F.lit("["), text, F.lit(f",{json.dumps(sentinel_value)}]"))
    return F.transform(
        F.array(F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def json_object(text: Column) -> Column:
    """Parse a JSON object into a string map, preserving key order. Return null unless the input is one complete object."""
    return _parse_strict_json(text, "map<string,string>", {"": _END_SENTINEL})


def parse_json_record(text: Column, keys: Sequence[str]) -> Column:
    """Parse like `json_object`, but into a struct of `keys`. Keys must match exactly, and missing keys yield null."""
    fields = ",".join(f"{quoted(key)}:string" for key in keys)
    return _parse_strict_json(
        text, f"struct<{fields}>", dict.fromkeys(keys[:1], _END_SENTINEL)
    )


def json_strings(text: Column) -> Column:
    """Extract only the string elements of a JSON array. Return null unless the input is one complete array."""
    items = _parse_strict_json(text, "array<variant>", [_END_SENTINEL])
    strings = F.filter(items, lambda item: F.schema_of_variant(item) == "STRING")
    return F.transform(strings, lambda item: item.cast("string"))


def _build_replace_expr(column: str, replacements: Mapping[str, str]) -> str:
    # This runs for every column of wide tables, and one SQL string is much faster to build than nested Column calls.
    text = quoted(column)
    for old, new in replacements.items():
        text = f"replace({text}, '{old}', '{new}')"
    return text


def normalize_line_endings(column: str) -> Column:
    """Convert CRLF and standalone CR line endings to LF."""
    return F.expr(_build_replace_expr(column, {"\r\n": "\n", "\r": "\n"}))


def to_single_line(column: str) -> Column:
    """Replace each line break or tab with a single space. Empty strings become null."""
    replace_expr = _build_replace_expr(
        column, dict.fromkeys(["\r\n", "\r", "\n", "\t"], " ")
    )
    return F.expr(f"CASE WHEN {quoted(column)} != '' THEN {replace_expr} END")
