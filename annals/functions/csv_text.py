"""SQL expressions for parsing individual CSV lines and headers.

The dialect matches the file scan: fields are comma-delimited; a field that starts with a quote
extends to its closing quote or the end of the input, with embedded quotes escaped by doubling;
all other characters are literal; an empty field is null.
"""

from collections.abc import Sequence

from annals.functions.conversions import quoted

RAGGED_COLUMN = "_ragged"

# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}"?[^,]*+|[^,]*+)'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:{_CLOSED_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

# The second option would otherwise default to NUL, making the parser drop that character inside quotes.
_QUOTE_ESCAPE_OPTIONS = """'escape', '"', 'charToEscapeQuoteEscaping', '"'"""


def is_blank_sql(line: str) -> str:
    """Build SQL that checks whether a line is empty or contains only whitespace."""
    return rf"({line} RLIKE r'^[\x00-\x20]*+\z')"


def has_unclosed_quote_sql(line: str) -> str:
    """Build SQL that checks whether the first line of a record ends inside a quoted field."""
    return f"({line} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}')"


def strip_carriage_return_sql(line: str) -> str:
    """Build SQL that strips the trailing CR left by splitting CRLF text on line feeds."""
    return f"IF(endswith({line}, char(13)), left({line}, length({line}) - 1), {line})"


def parse_fields_sql(line: str, columns: Sequence[str | None]) -> str:
    """Build SQL that parses a line into a struct. ``_ragged`` is null if the field count matches ``columns``."""
    field_names = [
        column or f"_{position}" for position, column in enumerate(columns)
    ] or ["_0"]
    schema = ", ".join(
        f"{quoted(name)} string" for name in [*field_names, RAGGED_COLUMN]
    )
    # Close an opening quote at the very end of a line, or the parser would treat it as the field's value.
    closed_line = f"""IF(endswith({line}, '"') AND {has_unclosed_quote_sql(line)}, concat({line}, '"'), {line})"""
    return f"from_csv({closed_line}, '{schema}', map({_QUOTE_ESCAPE_OPTIONS}, 'columnNameOfCorruptRecord', '{RAGGED_COLUMN}'))"


def parse_header_sql(header: str) -> str:
    """Build SQL that splits a header into raw column names, stripping any BOM. A blank header gives an empty array."""
    text = rf"regexp_replace({header}, r'^\uFEFF', '')"
    fields = f"regexp_extract_all(concat(',', {text}), r'{_FIELD_PATTERN}', 1)"
    unquoted = f"""replace(regexp_extract(field, r'^"({_QUOTED_CONTENT_PATTERN})', 1), '""', '"')"""
    value = f"""CASE WHEN field IN ('', '"', '""') THEN NULL
        WHEN startswith(field, '"') THEN {unquoted} ELSE field END"""
    return f"IF({is_blank_sql(text)}, array(), transform({fields}, field -> {value}))"


def normalize_column_name_sql(raw_name: str) -> str:
    """Build SQL that normalizes a column name to lowercase alphanumeric parts joined by ``_``."""
    return f"nullif(lower(btrim(regexp_replace({raw_name}, '[^A-Za-z0-9]+', '_'), '_')), '')"
