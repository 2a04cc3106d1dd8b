"""Character-by-character reference parser for the CSV dialect, used to verify the readers."""

import re

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|(?!")[^,]*)'


def is_defined(line: str) -> bool:
    """Return True if the line has no text between a closing quote and the next comma."""
    return bool(
        re.fullmatch(rf'(?:{_FIELD_PATTERN},)*(?:{_FIELD_PATTERN}|"(?:[^"]|"")*)', line)
    )


def read_records(text: str, multiline: bool = False) -> list[list[str | None]]:
    """Parse CSV text and return its non-blank records, including the header."""
    text = text.removeprefix("﻿").replace("\r\n", "\n") + "\n"
    records = []
    fields = []
    value = ""
    state = "start"
    start = 0
    for index, char in enumerate(text):
        is_record_end = char == "\n" and not (multiline and state == "quoted")
        if is_record_end or (char == "," and state != "quoted"):
            fields.append(value or None)
            value, state = "", "start"
        elif char == '"' and state in ("start", "closed"):
            value += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' and state == "quoted":
            state = "closed"
        else:
            value += char
            state = "quoted" if state == "quoted" else "plain"
        if is_record_end:
            if text[start:index].strip():
                records.append(fields)
            fields, start = [], index + 1
    return records


def read_rows(text: str, multiline: bool = False) -> list[dict[str, str | None]]:
    """Return each data record as a dict keyed by normalized column name."""
    header, *records = read_records(text, multiline) or [[]]
    columns = [
        re.sub("[^a-z0-9]+", "_", raw_name.lower()).strip("_") for raw_name in header
    ]
    return [
        dict(zip(columns, [*record, *[None] * len(columns)], strict=False))
        for record in records
    ]
