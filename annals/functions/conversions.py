"""Convert strings to int, double, money and date.

Unparseable values become null. The accepted formats are defined explicitly here, so the
result does not depend on ANSI mode, the time parser policy or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# The patterns avoid backslashes, because their meaning in SQL literals depends on a session setting.
_WHITESPACE_PATTERN = "[ \t\n\v\f\r]*+"
_INTEGER_PART_PATTERN = "([+-]?[0-9]++)(?:[.][0-9]*+)?"
_NUMBER_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_US_DATE_PATTERN = "^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"


def quoted(name: str) -> str:
    """Quote a column, schema or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifier_sql(name: str) -> str:
    """Quote each part of a dot-separated catalog identifier."""
    return ".".join(map(quoted, name.split(".")))


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _full_match_pattern(pattern: str) -> str:
    """Build a SQL regex literal that matches the entire string, allowing surrounding whitespace."""
    return f"'(?d)^{_WHITESPACE_PATTERN}(?:{pattern}){_WHITESPACE_PATTERN}$'"


def int_sql(text: str) -> str:
    return f"try_cast(nullif(regexp_extract({text}, {_full_match_pattern(_INTEGER_PART_PATTERN)}, 1), '') AS int)"


def double_sql(text: str) -> str:
    pattern = _full_match_pattern(f"{_NUMBER_PATTERN}[dD]?|NaN|[+-]?Infinity")
    return f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({text} AS double) END"


def money_sql(text: str) -> str:
    # Check the value as a double first to handle exponents like 1e-999999999, which a decimal cast would expand.
    return f"""CAST(CASE WHEN {text} RLIKE {_full_match_pattern(_NUMBER_PATTERN)} THEN
        IF(abs(try_cast({text} AS double)) < 0.001D, 0, try_cast({text} AS decimal(17,2)))
    END AS {MONEY_TYPE})"""


def date_sql(text: str) -> str:
    matches_format = f"octet_length({text}) = 10 AND {text} RLIKE '{_US_DATE_PATTERN}'"
    iso_date = (
        f"concat_ws('-', substr({text}, 7), substr({text}, 1, 2), substr({text}, 4, 2))"
    )
    return f"CASE WHEN {matches_format} THEN try_cast({iso_date} AS date) END"


_CONVERTERS = {"int": int_sql, "double": double_sql, "date": date_sql, "string": str}


def conversion_sql(column: str, sql_type: str) -> str:
    """Build SQL that converts a string column to int, double, date or string."""
    return _CONVERTERS[sql_type](quoted(column))


def to_int(column: str) -> Column:
    """Parse a 32-bit integer, truncating any fraction. ``1e2``, ``.5`` and ``1,000`` become null."""
    return F.expr(int_sql(quoted(column)))


def to_double(column: str) -> Column:
    """Parse a double. Values with currency symbols or thousands separators become null."""
    return F.expr(double_sql(quoted(column)))


def to_money(column: str) -> Column:
    """Parse a decimal amount below 10^15, rounded half away from zero to cents."""
    return F.expr(money_sql(quoted(column)))


def to_us_date(column: str) -> Column:
    """Parse a valid calendar date in strict MM/dd/yyyy format."""
    return F.expr(date_sql(quoted(column)))
