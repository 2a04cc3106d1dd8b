"""Lossless CSV extracts of general payments, partitioned by state and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs, total
from annals.functions.file_names import extract_year
from annals.functions.payments import STATE_SQL
from annals.runtime import new_shared_path, task_count
from annals.sinks.table import Table
from annals.sources.records import add_payment_facts, read_table

# Notes contain line breaks and multiline CSV is not splittable (one task per file), so keep files small.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "multiLine": "true",
    "maxRecordsPerFile": "500000",
}


def get_extracts_table(spark: SparkSession, location: str) -> Table:
    """Return the CSV extracts table at ``location``, partitioned as ``state=../year=..``."""
    return Table(spark, location, ("state", "year"), "csv", _LOSSLESS_CSV_OPTIONS)


def write_extracts(records: DataFrame, extracts: Table) -> None:
    """Overwrite all extracts. Rows without a two-letter state code go to the ``UNKNOWN`` partition.

    Range partitioning by state, year and row ID limits the file count while splitting large states across tasks.
    """
    state = F.expr(rf"IF({STATE_SQL} RLIKE r'^[A-Z][A-Z]\z', {STATE_SQL}, 'UNKNOWN')")
    extracts_df = records.withColumns({"state": state, "year": extract_year()})
    num_partitions = task_count(records.sparkSession)
    extracts.replace_all(
        extracts_df.repartitionByRange(num_partitions, "state", "year", "row_id")
    )


def control_totals(extracts_df: DataFrame) -> DataFrame:
    """Compute control totals per state and year to detect lost rows, amounts, characters or line breaks."""
    return (
        add_payment_facts(extracts_df.withColumnRenamed("year", "folder_year"))
        .groupBy("state", F.col("folder_year").alias("year"))
        .agg(
            F.expr("count(*) AS row_count"),
            total("total_amount"),
            *exprs(
                "coalesce(sum(length(contextual_information)), 0) AS note_chars",
                "count_if(contains(contextual_information, char(10))) AS multiline_notes",
            ),
        )
    )


def export_state_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export general payments as CSV by state and year, and return control totals of the written files."""
    extracts = get_extracts_table(spark, output or new_shared_path(spark, "extracts"))
    write_extracts(read_table(spark, data_dir, "general_records"), extracts)
    return control_totals(extracts.read())
