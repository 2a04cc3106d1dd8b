"""Suggest entries for a dataset's rename map.

A renamed column appears in the header drift as one dropped and one added column in the same year.
The two are matched by name similarity and value patterns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import SOURCE_FILE_COLUMN
from annals.functions.aggregates import exprs
from annals.functions.conversions import quoted
from annals.operators.manifest import parse_file_names, latest_per_period
from annals.quality.headers import header_drift
from annals.runtime import checkpoint, local_frame
from annals.sources.csv_files import collect_files
from annals.sources.csv_lines import parse_numbered_csv_lines
from annals.sources.records import read_table

MIN_NAME_SIMILARITY = 0.3
MIN_VALUE_SIMILARITY = 0.5

# '1250.00' has the pattern '9999.99', and 'Acme Labs 2' has the pattern 'a9'.
_VALUE_PATTERN_SQL = r"regexp_replace(regexp_replace(trim(value), r'\p{L}[\p{L} ]*+', 'a'), '[0-9]', '9')"

_CHANGE_KEYS = ["dataset", "year"]


def find_rename_candidates(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Find pairs of dropped and added columns that are mutual best matches.

    ``name_similarity`` is the greater of the names' token overlap (relative to the shorter name) and their
    normalized Levenshtein similarity. ``value_similarity`` is the histogram intersection of the two
    columns' value patterns. ``score`` is the mean of both, from 0 to 1.
    """
    frequencies = checkpoint(_pattern_frequencies(listing, lines))
    dropped = frequencies.filter("change = 'dropped'").selectExpr(
        *_CHANGE_KEYS, "shape", "column_name AS old_name", "share AS old_share"
    )
    added = frequencies.filter("change = 'added'").selectExpr(
        *_CHANGE_KEYS, "shape", "column_name AS new_name", "share AS new_share"
    )
    old_tokens = "split(old_name, '_')"
    new_tokens = "split(new_name, '_')"
    name_similarity_sql = f"""greatest(
        size(array_intersect({old_tokens}, {new_tokens})) / least(size({old_tokens}), size({new_tokens})),
        1 - levenshtein(old_name, new_name) / greatest(length(old_name), length(new_name)))"""
    scored = (
        dropped.join(added, [*_CHANGE_KEYS, "shape"])
        .groupBy(*_CHANGE_KEYS, "old_name", "new_name")
        .agg(F.expr("round(sum(least(old_share, new_share)), 6) AS value_similarity"))
        .withColumn("name_similarity", F.expr(f"round({name_similarity_sql}, 6)"))
        .filter(f"name_similarity >= {MIN_NAME_SIMILARITY}")
        .filter(f"value_similarity >= {MIN_VALUE_SIMILARITY}")
        .withColumn("score", F.expr("(name_similarity + value_similarity) / 2"))
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY dataset, year, {} ORDER BY score DESC, {})"
    )
    rank_sum_sql = " + ".join(
        [
            rank_sql.format("old_name", "new_name"),
            rank_sql.format("new_name", "old_name"),
        ]
    )
    return (
        scored.withColumn("places", F.expr(rank_sum_sql))
        .filter("places = 2")
        .select(
            *_CHANGE_KEYS,
            "old_name",
            "new_name",
            "name_similarity",
            "value_similarity",
            "score",
        )
    )


def suggest_legacy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rename map entries from the headers and values of the landed files."""
    listing = read_table(spark, data_dir, "csv_files")
    return find_rename_candidates(listing, read_table(spark, data_dir, "csv_lines"))


def _pattern_frequencies(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the relative frequency of each value pattern in each dropped or added column.

    Headers are collected to the driver because they determine which files and fields are read.
    """
    spark = listing.sparkSession
    latest_files = collect_files(latest_per_period(parse_file_names(listing)))
    file_by_dataset_year = {
        (file.dataset, file.period.year): file for file in latest_files
    }
    file_by_change = {
        (row.dataset, row.year, row.change, row.column_name): file_by_dataset_year[
            row.dataset, row.year if row.change == "added" else row.previous_year
        ]
        for row in header_drift(listing)
        .filter("change IN ('added', 'dropped')")
        .collect()
    }
    schema = "dataset string, year int, change string, column_name string"
    if not file_by_change:
        return local_frame(spark, [], f"{schema}, shape string, share double")

    column_names = sorted({change[-1] for change in file_by_change})
    files_to_read = [
        file.keeping(column_names) for file in dict.fromkeys(file_by_change.values())
    ]
    stack_args = ", ".join(f"'{name}', {quoted(name)}" for name in column_names)
    pattern_counts = (
        parse_numbered_csv_lines(lines, files_to_read)
        .selectExpr(
            SOURCE_FILE_COLUMN,
            f"stack({len(column_names)}, {stack_args}) AS (column_name, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy(
            SOURCE_FILE_COLUMN, "column_name", F.expr(f"{_VALUE_PATTERN_SQL} AS shape")
        )
        .agg(*exprs("count(*) AS found"))
    )
    join_keys = [SOURCE_FILE_COLUMN, "column_name"]
    non_null_counts = pattern_counts.groupBy(*join_keys).agg(
        *exprs("sum(found) AS filled")
    )
    change_rows = [(*change, file.file_name) for change, file in file_by_change.items()]
    changed_columns = local_frame(
        spark, change_rows, f"{schema}, {SOURCE_FILE_COLUMN} string"
    ).join(non_null_counts, join_keys)
    return pattern_counts.join(changed_columns, join_keys).selectExpr(
        *_CHANGE_KEYS, "change", "column_name", "shape", "found / filled AS share"
    )
