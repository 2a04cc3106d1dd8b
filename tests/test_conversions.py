import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from annals.datasets import ColumnTypes
from annals.functions.conversions import to_double, to_int, to_money, to_us_date
from annals.functions.file_names import (
    extract_dataset,
    extract_period,
    extract_release_date,
    extract_year,
)
from annals.operators.projection import convert_columns
from annals.runtime import local_frame

INT_CASES = {
    **{
        "3": 3,
        " 3 ": 3,
        "\t3\n": 3,
        "+4": 4,
        "1.0": 1,
        "-1.9": -1,
        "5.": 5,
        "0000000000007": 7,
    },
    **{"2147483647": 2147483647, "-2147483648": -2147483648},
    **dict.fromkeys(
        ["", " ", "abc", "1e2", "1,000", ".5", "2147483648", "١٢", "3 ", None]
    ),
}
DOUBLE_CASES = {
    **{
        "12.50": 12.5,
        " 1e3 ": 1000.0,
        "1250e-2": 12.5,
        "5d": 5.0,
        ".5": 0.5,
        "-0": 0.0,
    },
    **{"Infinity": math.inf, "-Infinity": -math.inf},
    **dict.fromkeys(["", "$5", "1,234.50", "0x1p3", "1e", "N/A", None]),
}
MONEY_CASES = {
    **{"12.5": Decimal("12.50"), "1250e-2": Decimal("12.50"), " 7\n": Decimal("7.00")},
    **{
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999": Decimal("1.00"),
    },
    **{
        "0.005": Decimal("0.01"),
        "1e-999999999": Decimal("0.00"),
        "0e50": Decimal("0.00"),
    },
    "999999999999999.99": Decimal("999999999999999.99"),
    **dict.fromkeys(
        ["1e15", "-1e15", "1e999999999", "5d", "NaN", "Infinity", "$5", "١٢", "", None]
    ),
}
DATE_CASES = {
    **{"01/18/2024": date(2024, 1, 18), "02/29/2020": date(2020, 2, 29)},
    **{"11/30/0002": date(2, 11, 30), "10/10/1582": date(1582, 10, 10)},
    **dict.fromkeys(["1/5/2020", "02/30/2020", "13/01/2020", "2020-01-05", "01/18/24"]),
    **dict.fromkeys(
        [" 01/18/2024", "01/18/2024\n", "01/18/20245", "01/01/0000", "", None]
    ),
}
SESSION_CONFIGS = [
    {"spark.sql.ansi.enabled": "true"},
    {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.parser.escapedStringLiterals": "true",
    },
]


def apply_conversion(spark, convert, texts) -> dict:
    df = local_frame(spark, zip(texts), "text string").repartition(1)
    table = df.withColumn("value", convert("text")).toArrow()
    return dict(zip(table["text"].to_pylist(), table["value"].to_pylist(), strict=True))


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize(
    "convert, cases",
    [
        (to_int, INT_CASES),
        (to_double, DOUBLE_CASES),
        (to_money, MONEY_CASES),
        (to_us_date, DATE_CASES),
    ],
)
def test_conversions_are_independent_of_session_config(
    spark, configure, session, convert, cases
):
    configure(session)
    assert apply_conversion(spark, convert, cases) == cases


def test_to_double_parses_nan(spark):
    assert math.isnan(apply_conversion(spark, to_double, ["NaN"])["NaN"])


@given(st.lists(st.decimals(-(10**14), 10**14, places=4), min_size=50, max_size=200))
def test_money_is_rounded_half_away_from_zero(spark, amounts):
    expected = {
        text: amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
        for text in (f"{amount:f}", f"{amount:e}")
    }
    assert apply_conversion(spark, to_money, expected) == expected


def test_only_declared_columns_are_converted(spark):
    raw_df = local_frame(
        spark, [("007", "1.9", "1.9")], "id string, both string, `a.b` string"
    )
    typed_df = convert_columns(
        raw_df, ColumnTypes(ints=["both", "absent"], doubles=["both", "a.b"])
    )
    assert typed_df.first().asDict() == {"id": "007", "both": 1, "a.b": 1.9}


@pytest.mark.parametrize(
    "name, dataset, year, release",
    [
        ("OP_DTL_GNRL_PGYR2021_P01182024.csv", "general", 2021, date(2024, 1, 18)),
        ("OP_DTL_RSRCH_PGYR20215_P01182024", "research", 2021, None),
        (
            "OP_DTL_OWNRSHP_PGYR1999_P06302023 (1).bak",
            "ownership",
            1999,
            date(2023, 6, 30),
        ),
        ("OP_REMOVED_DELETED_PGYR2020_P13452023.csv", "deleted", 2020, None),
        ("OP_DTL_GNRL_PGYRXXXX_P01182024.csv", "general", None, None),
        ("op_dtl_gnrl_pgyr2019_p01182024.csv", None, None, None),
        ("old/OP_DTL_GNRL_PGYR2021.csv", None, None, None),
    ],
)
def test_extracts_metadata_from_file_name(spark, name, dataset, year, release):
    files_df = local_frame(spark, [(name,)], "file_name string")
    metadata = files_df.select(
        extract_dataset(), extract_year(), extract_period(), extract_release_date()
    ).first()
    assert tuple(metadata) == (dataset, year, year and date(year, 12, 31), release)
