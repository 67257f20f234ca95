"""The column functions restated as DuckDB expressions, from which each package's `duckdb_sql` is built.

Those statements say plainly what a query returns, with no thought for scale, and the tests compare the two.
"""

from collections.abc import Iterable


def integer(text: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS {data_type}) END"


def identifier(text: str) -> str:
    return integer(text, "BIGINT")


def decimal(text: str, data_type: str = "DECIMAL(18,6)") -> str:
    number = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{number}') THEN TRY_CAST({text} AS {data_type}) END"


def money(text: str) -> str:
    return decimal(f"translate({text}, '$,', '')")


def percent(text: str) -> str:
    return decimal(f"translate({text}, '%', '')")


def day(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def to_single_line(text: str) -> str:
    return rf"nullif(regexp_replace({text}, '\r\n|[\r\n\t]', ' ', 'g'), '')"


def is_json_object(text: str) -> str:
    return (
        f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END"
    )


def rounded_ratio(total: str, count: str) -> str:
    """A quotient to two places. DuckDB divides decimals as doubles, so this counts in millionths."""
    millionths = f"CAST(CAST({total} AS DECIMAL(28,6)) * 1000000 AS HUGEINT)"
    size = f"nullif(abs(CAST({count} AS HUGEINT)), 0)"
    cents = f"sign({millionths}) * sign({count}) * ((abs({millionths}) + 5000 * {size}) // (10000 * {size}))"
    return f"CAST(CAST({cents} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"


def mean(value: str) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})")


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def percent_where(condition: str, whole: str = "count(*)") -> str:
    return rounded_ratio(f"100 * {count_where(condition)}", whole)


def quantile(value: str, fraction: float, places: int = 2) -> str:
    return f"CAST(round(quantile_cont(CAST({value} AS DECIMAL(28,9)), {fraction}), {places}) AS DECIMAL(18,{places}))"


def union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)
