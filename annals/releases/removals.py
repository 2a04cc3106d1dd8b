"""Apply removal notices and reconcile them against the records actually removed.

A notice *matches* a record if their ids are equal and its payment type is the record's dataset.
Ingestion only stores notices; the jobs in this module apply them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import GENERAL
from annals.functions.aggregates import exprs
from annals.functions.payments import NOTICE_DATASET_SQL
from annals.operators.frames import union_datasets, union_all
from annals.operators.manifest import get_latest_file_names
from annals.operators.skew import Lookup
from annals.runtime import run_concurrently, new_shared_path
from annals.sinks.table import Snapshot
from annals.sources.records import (
    read_all_payments,
    read_general_payments,
    read_prior_payments,
    read_removal_notices,
)


def get_notice_record_ids(notices: DataFrame, dataset: str) -> DataFrame:
    """Return the non-null ``record_id`` of each notice for the dataset, including duplicates."""
    return notices.filter(
        f"{NOTICE_DATASET_SQL} = '{dataset}' AND record_id IS NOT NULL"
    ).select("record_id")


def split_by_notices(
    records: DataFrame, notices: DataFrame, dataset: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(remaining, removed)``, where removed records match a notice."""
    id_lookup = Lookup(
        get_notice_record_ids(notices, dataset).distinct(), ["record_id"]
    )
    remaining, removed = (
        id_lookup.join(records, how, ["row_id"]) for how in ("anti", "semi")
    )
    return remaining.select(*records.columns), removed.select(*records.columns)


def store_remaining(
    records: Mapping[str, DataFrame], notices: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write remaining records to ``<output>/<dataset>`` and removed records to ``<output>/removed``."""
    spark = notices.sparkSession

    def apply_notices(dataset: str) -> DataFrame:
        remaining, removed = split_by_notices(records[dataset], notices, dataset)
        Snapshot(spark, f"{output}/{dataset}").replace(remaining)
        return removed.withColumn("dataset", F.lit(dataset))

    Snapshot(spark, f"{output}/removed").replace(
        union_all(run_concurrently(spark, apply_notices, list(records)))
    )
    return {
        dataset: Snapshot(spark, f"{output}/{dataset}").read() for dataset in records
    }


def reconcile_notices(
    prior: DataFrame, current: DataFrame, notices: DataFrame
) -> DataFrame:
    """Classify general record ids that have a removal notice or were removed without one.

    An id with a notice is ``still_published``, ``confirmed`` if only prior releases have it, or
    ``unknown``. An id without a notice is ``unannounced`` if it was dropped from a republished year.
    """
    is_republished = F.col("year").isin(
        [period.year for period in get_latest_file_names(current)]
    )
    occurrences = union_all(
        [
            current.selectExpr("record_id", "release_date", "true AS is_current"),
            prior.withColumn("republished", is_republished).selectExpr(
                "record_id", "release_date", "true AS is_prior", "republished"
            ),
            get_notice_record_ids(notices, GENERAL.name).selectExpr(
                "record_id", "true AS is_notice"
            ),
        ]
    )
    status_sql = """CASE
        WHEN count(is_notice) = 0
            THEN IF(count(is_current) = 0 AND count_if(republished) > 0, 'unannounced', NULL)
        WHEN count(is_current) > 0 THEN 'still_published'
        WHEN count(is_prior) > 0 THEN 'confirmed'
        ELSE 'unknown' END AS status"""
    return (
        occurrences.filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            *exprs(
                status_sql,
                "count(is_notice) AS notices",
                "max(release_date) AS last_release",
            )
        )
        .filter("status IS NOT NULL")
    )


def apply_deletions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the removal notices to the three datasets and store the remaining records."""
    output = output or new_shared_path(spark, "remaining")
    stored = store_remaining(
        read_all_payments(spark, data_dir),
        read_removal_notices(spark, data_dir),
        output,
    )
    return union_datasets(stored, "row_id", "record_id", "year", "amount")


def reconcile_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile removal notices against the records actually removed from the general payments."""
    prior = read_prior_payments(spark, data_dir)
    current = read_general_payments(spark, data_dir)
    return reconcile_notices(prior, current, read_removal_notices(spark, data_dir))
