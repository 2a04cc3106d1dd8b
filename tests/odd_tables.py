"""Generators for small input tables of edge-case rows. All names, IDs and malformed text are synthetic.

Each column is sampled from a small set of values so that ties, duplicates and hot keys are common.
"""

import csv
import io
import random
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from annals.datasets import DATASETS, DELETED, GENERAL, OWNERSHIP, RESEARCH, Dataset
from annals.sources.records import SCHEMAS
from tests.plain_csv import is_defined

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}

_PROFILE_IDS = [f"{number:09d}" for number in range(1, 41)]
_PROFILE_ID_VALUES = [
    *_PROFILE_IDS,
    *[_PROFILE_IDS[0]] * 20,
    *[None] * 8,
    "",
    "7",
    "000000003 ",
    "x",
    "999999999",
]
_AMOUNT_VALUES = [
    *(f"{cents / 100:.2f}" for cents in range(100, 3000, 137)),
    *[
        "12.5",
        "12.50",
        "1250e-2",
        " 7 ",
        "1.005",
        "-1.005",
        "-900",
        "0",
        "0.004",
        ".5",
        "5.",
    ],
    *["700", "4000", "99999.99", "999999999999999.99", "1e15", "5d", "NaN", "Infinity"],
    *["$5", "1,234.50", "N/A", "", " ", None, None],
]
_DATE_VALUES = [
    *[
        "01/01/2020",
        "03/30/2020",
        "03/31/2020",
        "12/30/2020",
        "12/31/2020",
        "01/01/2021",
    ],
    *[
        "12/31/2021",
        "01/01/2022",
        "01/02/2023",
        "02/29/2020",
        "06/15/2019",
        "01/01/2019",
    ],
    *[
        "11/30/0002",
        "12/31/9999",
        "02/30/2020",
        "1/5/2020",
        " 01/18/2024",
        "2020-01-05",
        "",
        None,
    ],
]
_TEXT_VALUES = [
    *[
        "plain",
        'a "quoted", word',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "lone\rcr",
        "c:\\",
        " padded ",
        "é😀",
    ],
    *['"', ",", "\n", "x" * 20_000, '""' * 3000, "", None, None],
]
_VALUES_BY_COLUMN = {
    "change_type": ["NEW", "CHANGED", None],
    "record_id": [*map(str, range(1, 150)), *["7"] * 50, *[None] * 15, "", "7 ", "07"],
    "recipient_type": ["Physician", "Hospital", None],
    "hospital_id": ["h1", "h2", _PROFILE_IDS[1], None, None],
    "recipient_state": ["CA", "CA", " ca", "NY", "NA", "Cal", "", "é1", None],
    "recipient_specialty": ["Urology", "Urology", "Urology", "", None],
    "payer_id": [*"aaaaabbcdefgh", "é", "Z", "", None],
    "payer_name": [
        "Acme, Inc.",
        " Acme, Inc. ",
        "ACME INC",
        "Äcme",
        "...",
        " ",
        "",
        None,
    ],
    "number_of_payments_included_in_total_amount": [
        "1",
        "1.9",
        " 3 ",
        "1e2",
        "2147483648",
        None,
    ],
    "form_of_payment": ["Cash", "In kind", None],
    "nature_of_payment": ["Meals", "Meals", "Meals", "meals", "Travel", "", None],
    "dispute_status": ["Yes", " YES ", "No", "no", "maybe", None],
    "program_year": ["2020", "2021.0", " 2022 ", "FY20", "", None],
    "study_id": [*(f"s{number}" for number in range(25)), *["s0"] * 5, "", None, None],
    "study_name": ["Trial", " Trial ", "trial", "Ärger", " ", None],
    "payment_type": ["General", " general ", "RESEARCH", "Ownership", "Other", None],
    "interest_held_by": ["Self", None],
}
_FILE_SUFFIXES = {
    "current": [
        *["2018_P01182024.csv", "2020_P01182024.csv", "2020_P01182024.csv", "2020.csv"],
        *[
            "2021_P01182024.csv",
            "2021_P01182024 (1).csv",
            "2022_P01182024.csv",
            "2022_P13452023.csv",
        ],
        *["2019_P01182024.csv", "XXXX.csv"],
    ],
    "prior": [
        *[
            "2015_P01212022.csv",
            "2020_P06302023.csv",
            "2020_P06302022.csv",
            "2021_P12312022.csv",
        ],
        *["2021_P01182024.csv", "2022_P07012024.csv", "2019.csv", "19.csv"],
    ],
}


def write_table(output_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Write an input table as Parquet. Columns missing from a row are null."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
    )


def zip_bytes(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, empty: bool = False, skip_ambiguous: bool = False
) -> str:
    """Write all input tables (with no rows if ``empty``) and return the output directory.

    With ``skip_ambiguous``, CSV lines with text after a closing quote are excluded because the dialect
    does not define how to parse them.
    """
    rng = random.Random(seed)
    csv_files, csv_lines = _make_csv_tables(rng)
    tables = {
        "general_records": _make_records(rng, GENERAL, 1500),
        "general_prior": _make_records(rng, GENERAL, 700, "prior"),
        "research_records": _make_records(rng, RESEARCH, 120),
        "ownership_records": _make_records(rng, OWNERSHIP, 200),
        "removed_records": _make_records(rng, DELETED, 60),
        "recipient_profiles": _make_profiles(rng),
        "csv_files": csv_files,
        "csv_lines": [
            row for row in csv_lines if not skip_ambiguous or is_defined(row["line"])
        ],
        "archives": _make_archive_rows(rng),
        "landed_files": _make_landed_file_rows(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, [] if empty else rows)
    return str(output_dir)


def _get_candidate_values(column: str) -> list:
    if column in _VALUES_BY_COLUMN:
        return _VALUES_BY_COLUMN[column]
    if column.endswith("profile_id"):
        return _PROFILE_ID_VALUES + [None] * (
            60 if column.startswith("investigator") else 0
        )
    if "amount" in column or column == "value_of_interest":
        return _AMOUNT_VALUES
    if "date" in column:
        return _DATE_VALUES
    if column.startswith("product"):
        return ["Alpha", " alpha ", "Beta", "Gämma", " ", "", None, None]
    return _TEXT_VALUES


def _make_records(
    rng: random.Random, dataset: Dataset, num_rows: int, snapshot: str = "current"
) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-100_000, 400_000), num_rows):
        fields = {
            column: rng.choice(_get_candidate_values(column))
            for column in dataset.columns
        }
        if rows and rng.random() < 0.15:
            changed_column = rng.choice([*dataset.columns[:3], "record_id"])
            fields = {**rng.choice(rows), changed_column: fields[changed_column]}
        file_name = dataset.prefix + rng.choice(_FILE_SUFFIXES[snapshot])
        rows.append({**fields, "row_id": row_id, "file_name": file_name})
    return rows


def _make_profiles(rng: random.Random) -> list[dict]:
    associated_ids = [*_PROFILE_IDS, *[None] * 80, "unlisted"]
    rows = [
        {
            "profile_id": profile_id,
            "associated_profile_id_1": rng.choice(associated_ids),
            "associated_profile_id_2": rng.choice(associated_ids),
            "provider_number": rng.choice(["PN1", None]),
            "first_name": rng.choice(
                ["Ann", " ann ", "Anna", "Änn", "A", "😀nn", " ", None]
            ),
            "last_name": rng.choice(["Lee", "LEE", "Le", "Leeee", "Eel", "", None]),
            "state": rng.choice([" tx ", "", None]),
            "zip": rng.choice(
                ["01234", "01234", " 01234-5678", "99999", "1234", "abcde", None]
            ),
            "specialty": rng.choice(["Urology", "Urology", "", None]),
        }
        for profile_id in [*_PROFILE_IDS[:34], ""]
    ]
    return rows + rng.sample(rows, 8)


def _make_csv_lines(rng: random.Random, dataset: Dataset, num_rows: int) -> list[str]:
    """Return the physical lines of a CSV file with schema drift and malformed rows."""
    columns = [c for c in dataset.columns if c == "record_id" or rng.random() < 0.85]
    legacy_names = {new: old for old, new in dataset.former_columns.items()}
    rng.shuffle(columns)
    format_header = rng.choice(
        [str.upper, str.title, lambda name: f" {name.replace('_', '. ')} ($)"]
    )
    headers = [
        format_header(legacy_names.get(c, c) if rng.random() < 0.3 else c)
        for c in columns
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
    writer.writerow([*headers, "Extra, Note"] if rng.random() < 0.3 else headers)
    for _ in range(num_rows):
        fields = [rng.choice(_get_candidate_values(column)) or "" for column in columns]
        writer.writerow(
            rng.choice([fields] * 8 + [fields[:3], [*fields, "x", "y"], []])
        )
    return (
        (rng.choice(["", "\ufeff"]) + buffer.getvalue())
        .replace("\r\n", "\n")
        .split("\n")[:-1]
    )


def _make_csv_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    suffixes = [
        "2016.CSV",
        "2019_P06302023.csv",
        "2020_P06302023.csv",
        "2020_P01182024 [a]+%20.csv",
    ]
    suffixes += ["2021_P01182024.csv", "2021_P12312023.csv", "2022_P01182024.txt"]
    lines_by_file = {
        dataset.prefix
        + suffix: _make_csv_lines(rng, dataset, rng.choice([0, 25, 25, 25]))
        for dataset in DATASETS
        for suffix in suffixes
    }
    lines_by_file["notes.txt"] = [
        'Id,A B,A-B,###,Load Date,,"",a.b,"x ""y"", z",Año,',
        "1,2",
    ]
    lines_by_file["blank.csv"] = [""]
    csv_files = [
        {"file_name": name, "header": lines[0]} for name, lines in lines_by_file.items()
    ]
    data_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines[1:]
    ]
    data_lines.append(
        (f"{GENERAL.prefix}2023_P01182024.csv", "a line of an unlisted file")
    )
    csv_lines = [
        {"line_id": 700 * index - 90_000, "file_name": name, "line": line}
        for index, (name, line) in enumerate(data_lines)
    ]
    rng.shuffle(csv_lines)
    return csv_files, csv_lines


def _make_archive_rows(rng: random.Random) -> list[dict]:
    def make_yearly_members(year: int, release_date: str) -> list[tuple[str, bytes]]:
        names = [f"{dataset.prefix}{year}_P{release_date}.csv" for dataset in DATASETS]
        texts = [
            "\r\n".join(_make_csv_lines(rng, dataset, rng.choice([0, 6])))
            for dataset in DATASETS
        ]
        extras = [
            ("README.txt", f"damage me {year}".encode()),
            ("docs/", b""),
            ("../up.csv", b"x"),
        ]
        return [
            *zip(names, map(str.encode, texts), strict=True),
            *extras,
            (f"docs/{names[0]}", b"A\n1"),
        ]

    profile_members = [
        (
            "people.CSV",
            b"\xef\xbb\xbfState,Profile ID,First_Name\nCA,007,Ann\n\n,008\n",
        ),
        (
            "more/people + 2.csv",
            b"Profile_ID,Last_Name\n009,M\xc3\xbcller\n009,M\xc3\xbcller",
        ),
        ("notes.txt", b"not a list"),
        ("/etc/people.csv", b"Profile_ID\n1"),
    ]
    rows = []
    for root_id in (1, 2, 30):
        archives = {
            "PGYR19_P011824.ZIP": zip_bytes(
                make_yearly_members(2019, "01182024")
            ).replace(b"damage", b"DAMAGE"),
            "PGYR20_P011824.ZIP": zip_bytes(
                make_yearly_members(2020, "01182024"),
                rng.choice([zipfile.ZIP_BZIP2, zipfile.ZIP_DEFLATED]),
            ),
            "PGYR20_P063023.ZIP": zip_bytes(
                make_yearly_members(2020, "06302023"), zipfile.ZIP_DEFLATED
            ),
            "PGYR21_P011824.zip": zip_bytes(make_yearly_members(2021, "01182024")),
            "PGYR18_P011824.ZIP": zip_bytes(make_yearly_members(2018, "01182024"))[
                :-30
            ],
            "PGYR17_P011824.ZIP": rng.choice([b"", b"junk", zip_bytes([])]),
            "PHPRFL_P011824.ZIP": zip_bytes(profile_members),
            "PHPRFL_P011824 (2).ZIP": zip_bytes([("people.CSV", b"Profile_ID\n010\n")]),
            "pgyr22_p011824.zip": zip_bytes([("stray.txt", b"stray")]),
        }
        for name in rng.sample(sorted(archives), 8):
            rows.append(
                {"root_id": root_id, "file_name": name, "content": archives[name]}
            )
    return rows


def _make_landed_file_rows(rng: random.Random) -> list[dict]:
    suffixes = sorted({*_FILE_SUFFIXES["current"], *_FILE_SUFFIXES["prior"]})
    names = [
        dataset.prefix + suffix for dataset in (GENERAL, DELETED) for suffix in suffixes
    ]
    names += ["README.txt", "people.CSV", f"old/{names[0]}", names[0].lower()]
    return [
        {
            "root_id": root_id,
            "folder": folder,
            "file_name": name,
            "size_bytes": rng.choice([0, 14, 15]),
        }
        for root_id in (1, 2, 4)
        for folder in ("main", "supplement")
        for name in rng.sample(names, 24)
    ]
