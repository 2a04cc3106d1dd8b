"""Tests for the three CSV readers, using synthetic malformed lines to cover edge cases."""

import csv
import gzip
import io
import itertools
import random
import re
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from annals.functions.csv_text import normalize_column_name_sql
from annals.runtime import local_frame
from annals.sources.csv_files import SourceFile, scan_csv
from annals.sources.csv_lines import parse_csv_lines
from annals.sources.multiline import scan_multiline_csv
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.plain_csv import is_defined, read_records

COLUMNS = ("a", "b", "c")


def source(folder, text: str, name: str = "f.csv", columns=COLUMNS) -> SourceFile:
    (folder / name).write_bytes(text.encode())
    return SourceFile(name, columns, str(folder / name))


def padded(records) -> list[list]:
    return [[*record, None, None][:3] for record in records]


def make_well_defined_lines() -> list[str]:
    """Generate all short lines of CSV edge-case characters, excluding those with text after a closing quote."""
    lines = (
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('x", \\', repeat=length)
    )
    return list(filter(is_defined, lines))


@pytest.mark.parametrize("name", ["f.csv", "_hidden.csv"])
def test_scan_csv_matches_reference_parser(spark, tmp_path, name):
    text = "\ufeff\r\nA,B,C\r\n" + "\r\n".join(
        [*make_well_defined_lines(), "A,B,C", "#x", "\0,\t"]
    )
    df = scan_csv(spark, [source(tmp_path, text, name)])
    assert_same_rows(collect_sorted_rows(df, *COLUMNS), padded(read_records(text)[1:]))


def test_trailing_open_quote_is_null_and_bare_carriage_return_is_preserved(
    spark, tmp_path
):
    df = scan_csv(spark, [source(tmp_path, 'A,B,C\n1,"\n2,x\r3,y\n4,"a\rb"\r\n')])
    assert collect_sorted_rows(df, *COLUMNS) == [
        ("1", None, None),
        ("2", "x\r3", "y"),
        ("4", "a\rb", None),
    ]
    df = scan_multiline_csv(
        spark, [source(tmp_path, 'A,B,C\n2,x\r3,y\n4,"a\rb\r\nc",d\r\n')]
    )
    assert collect_sorted_rows(df, *COLUMNS) == [
        ("2", "x\r3", "y"),
        ("4", "a\rb\nc", "d"),
    ]


def test_parse_csv_lines_matches_reference_parser_and_flags_ragged_rows(spark):
    lines = make_well_defined_lines()
    lines_df = local_frame(
        spark, [("f", line) for line in lines], "src_file_name string, _line string"
    )
    parsed_df = parse_csv_lines(lines_df, [SourceFile("f", COLUMNS)])
    records = read_records("\n".join(lines))
    expected = [
        [*row, len(record) != 3]
        for row, record in zip(padded(records), records, strict=True)
    ]
    assert_same_rows(collect_sorted_rows(parsed_df, *COLUMNS, "_ragged"), expected)


def test_each_file_is_read_with_its_own_header(spark, tmp_path):
    files = [
        source(tmp_path, "B,A\n1,2\n", "new [1]+%41 é.csv", ("b", "a")),
        source(tmp_path, "\n\nA,C\n3,4\n", "it's old*.csv", ("a", "c")),
        source(tmp_path, "", "empty.csv", ()),
    ]
    for scan in (scan_csv, scan_multiline_csv):
        assert collect_sorted_rows(scan(spark, files), "src_file_name", *COLUMNS) == [
            ("it's old*.csv", "3", None, "4"),
            ("new [1]+%41 é.csv", "2", "1", None),
        ]


@pytest.mark.parametrize("scan", [scan_csv, scan_multiline_csv])
def test_hidden_files_are_read_with_original_names(spark, tmp_path, scan):
    folder = tmp_path / "a [b] 100% ${c}" / "7" / "main"
    folder.mkdir(parents=True)
    names = [
        "_a.csv",
        ".b é+%41 [1]#?.CSV",
        "c.csv._COPYING_",
        "_SUCCESS",
        "plain.csv",
        "_d.csv.gz",
    ]
    files = [
        replace(source(folder, f"A,B,C\n{i}\n", name), root_id=7)
        for i, name in enumerate(names)
    ]
    (folder / names[-1]).write_bytes(gzip.compress((folder / names[-1]).read_bytes()))
    rows = collect_sorted_rows(scan(spark, files), "a", "src_file_name", "src_root_id")
    assert rows == [(str(i), name, 7) for i, name in enumerate(names)]
    assert sorted(path.name for path in folder.iterdir()) == sorted(names)


@pytest.mark.parametrize("root_id", [None, 0])
@pytest.mark.parametrize("scan", [scan_csv, scan_multiline_csv])
def test_hidden_file_is_read_with_viewfs_cache_disabled(
    spark, configure, tmp_path, scan, root_id
):
    # Disable the cache so tasks cannot reuse the driver's file system, simulating a separate executor.
    configure({"fs.viewfs.impl.disable.cache": "true"})
    file = replace(
        source(tmp_path, "A,B,C\n1,2,3\n", "_Mixed Case.CSV"), root_id=root_id
    )
    assert collect_sorted_rows(scan(spark, [file]), "src_file_name", *COLUMNS) == [
        ("_Mixed Case.CSV", "1", "2", "3")
    ]


def test_hidden_file_is_split_into_partitions_without_shuffle_or_python_udfs(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    df = scan_csv(
        spark,
        [
            source(
                tmp_path,
                "A,B,C\n" + "".join(f"{n},x,y\n" for n in range(2000)),
                "_big.csv",
            )
        ],
    )
    assert sorted(int(a) for (a,) in collect_sorted_rows(df, "a")) == list(range(2000))
    assert len(set(collect_sorted_rows(df.selectExpr("spark_partition_id()")))) >= 8
    df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_control_characters_are_preserved_in_fields(spark, tmp_path):
    lines = filter(
        is_defined,
        (
            "".join(chars)
            for length in range(6)
            for chars in itertools.product('x",\0\x01', repeat=length)
        ),
    )
    text = "A,B,C\n" + "\n".join(f"1,{line}" for line in lines)
    assert_same_rows(
        collect_sorted_rows(scan_csv(spark, [source(tmp_path, text)]), *COLUMNS),
        padded(read_records(text)[1:]),
    )


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_unclosed_quote_does_not_consume_remaining_records(
    spark, configure, tmp_path, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    valid_text = 'A,B,C\n1,"' + "long\n" * 40 + '",x\n'
    malformed_text = '2,"stray\n\n' + "".join(f"{n},y,z\n" for n in range(60))
    rows = scan_multiline_csv(
        spark, [source(tmp_path, valid_text + malformed_text)], numbered=True
    ).collect()
    expected = padded(
        [*read_records(valid_text, multiline=True)[1:], *read_records(malformed_text)]
    )
    assert_same_rows([(row.a, row.b, row.c) for row in rows], expected)
    assert len({row.src_line_id for row in rows}) == len(rows)


@pytest.mark.parametrize("block_bytes", [40, 300, 1 << 20])
def test_multiline_records_are_parsed_across_block_boundaries(
    spark, configure, tmp_path, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    rng = random.Random(block_bytes)
    fragments = ["x", '"', ",", "\n", "\n\n", " ", '","', "long " * 30]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\r\n")
    writer.writerow(["A", "B", "C"])
    for _ in range(40):
        writer.writerow(
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)
        )
        buffer.write(rng.choice(["", "", "\n", '5" needle,a,b\n', "short\n"]))
    text = "﻿" + buffer.getvalue()
    df = scan_multiline_csv(spark, [source(tmp_path, text)])
    assert_same_rows(
        collect_sorted_rows(df, *COLUMNS),
        padded(read_records(text, multiline=True)[1:]),
    )


@given(st.lists(st.text(max_size=12), min_size=50, max_size=100))
def test_column_name_normalization_is_idempotent(spark, raw_names):
    normalized_df = local_frame(spark, zip(raw_names), "heading string").selectExpr(
        f"{normalize_column_name_sql('heading')} AS name"
    )
    for name, renormalized_name in normalized_df.selectExpr(
        "name", normalize_column_name_sql("name")
    ).collect():
        assert name == renormalized_name
        assert name is None or re.fullmatch("[a-z0-9]+(_[a-z0-9]+)*", name)
