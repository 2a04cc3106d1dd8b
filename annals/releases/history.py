"""Record version history and restated totals across all releases of each year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import TOTAL_TYPE, exprs, total
from annals.functions.file_names import extract_release_date, extract_year
from annals.operators.skew import Lookup, repartition_by_key
from annals.runtime import new_shared_path
from annals.sinks.table import Table
from annals.sources.records import read_general_payments, read_prior_payments

_TRACKED_COLUMNS = ("amount", "payment_date", "nature_of_payment")


def union_releases(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Union the prior and current rows whose file name contains a year and a release date.

    Adds an ``is_current`` flag and ``releases``, the sorted release dates of the row's year. The dates
    are computed once per file; each window partition contains the files of one year.
    """
    combined = prior.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )
    files = (
        combined.select("file_name")
        .distinct()
        .withColumns({"year": extract_year(), "release_date": extract_release_date()})
        .selectExpr(
            "*",
            "sort_array(collect_set(release_date) OVER (PARTITION BY year)) AS releases",
        )
        .filter("release_date IS NOT NULL")
    )
    return Lookup(files, ["file_name"]).join(
        combined.drop("year", "release_date"), spread_by=["row_id"]
    )


def build_record_versions(all_releases: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per record and run of consecutive releases with the same state.

    A version is valid until the release of its year that ``changed`` or ``dropped`` the record. A
    record that reappears starts a new version. Rows are shuffled and sorted once, in tasks of bounded
    size, and each window partition contains the rows of one record.
    """
    records = all_releases.filter("record_id IS NOT NULL").selectExpr(
        "year",
        "record_id",
        "release_date",
        "get(releases, array_position(releases, release_date)) AS next_release",
        "struct(is_current, row_id) AS precedence",
        f"struct({', '.join(_TRACKED_COLUMNS)}) AS state",
    )

    def deduplicate_per_release(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("year", "record_id", "release_date", "next_release")
        return grouped.agg(
            *exprs(
                "max(precedence) AS precedence", "max_by(state, precedence) AS state"
            )
        )

    window = "PARTITION BY year, record_id ORDER BY release_date"
    states = (
        repartition_by_key(records, ["year", "record_id"], deduplicate_per_release)
        .withColumn(
            "following", F.expr(f"lead(release_date) OVER ({window}, precedence)")
        )
        .filter("NOT following <=> release_date")
    )
    unchanged_sql = f"lag(next_release) OVER ({window}) = release_date AND lag(state) OVER ({window}) = state"
    return (
        states.withColumn("starts", F.expr(f"({unchanged_sql}) IS NOT TRUE"))
        .selectExpr(
            "*",
            f"CAST(count_if(starts) OVER ({window}) AS int) AS version",
            f"max(IF(starts, release_date, NULL)) OVER ({window}) AS valid_from",
            f"lead(starts, 1, true) OVER ({window}) AS ends",
        )
        .filter("ends")
        .selectExpr(
            "year",
            "record_id",
            "version",
            "valid_from",
            "next_release AS valid_to",
            "IF(next_release IS NULL, NULL, IF(following = next_release, 'changed', 'dropped')) AS ended_by",
            *(f"state.{column} AS {column}" for column in _TRACKED_COLUMNS),
        )
    )


def compute_restatements(all_releases: DataFrame) -> DataFrame:
    """Compute each payer's payment count and total per year and release, with release-over-release changes.

    A payer that is absent from a release counts as 0 in it, so the changes reconcile with the totals.
    """
    metrics = (
        all_releases.groupBy("year", "releases", "payer_id", "release_date")
        .agg(F.expr("count(*) AS payments"), total("total_amount"))
        .groupBy("year", "releases", "payer_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list((release_date, (payments, total_amount)))) AS figures"
            )
        )
    )

    def metric_sql(name: str, release: str) -> str:
        return f"coalesce(try_element_at(figures, {release}).{name}, 0)"

    def change_sql(name: str) -> str:
        current_sql = metric_sql(name, "release_date")
        previous_sql = metric_sql(name, "releases[number - 1]")
        return f"IF(number = 0, NULL, {current_sql} - {previous_sql})"

    return metrics.selectExpr(
        "*", "posexplode(releases) AS (number, release_date)"
    ).selectExpr(
        "year",
        "release_date",
        "payer_id",
        f"{metric_sql('payments', 'release_date')} AS payments",
        f"CAST({metric_sql('total_amount', 'release_date')} AS {TOTAL_TYPE}) AS total_amount",
        f"{change_sql('payments')} AS payments_change",
        f"CAST({change_sql('total_amount')} AS {TOTAL_TYPE}) AS amount_change",
    )


def record_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the version history of every general record across releases, with validity dates."""
    versions = build_record_versions(_read_all_releases(spark, data_dir))
    history = Table(spark, output or new_shared_path(spark, "history"), ("year",))
    history.replace_all(versions)
    return history.read().select(*versions.columns)


def restated_payer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each payer's yearly total was restated between releases."""
    return compute_restatements(_read_all_releases(spark, data_dir))


def _read_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_releases(
        read_prior_payments(spark, data_dir), read_general_payments(spark, data_dir)
    )
