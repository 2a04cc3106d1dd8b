"""Find profile ids that are referenced by records but missing from the supplement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import RESEARCH
from annals.functions.aggregates import exprs
from annals.functions.payments import PROFILE_IDS_SQL
from annals.operators.frames import union_datasets
from annals.sources.records import read_all_payments, profiles

ID_DIGITS = 9


def find_orphan_ids(
    records: Mapping[str, DataFrame], profiles_df: DataFrame
) -> DataFrame:
    """Return each orphan id with its row count per dataset and any known id it matches once normalized.

    Spreadsheets pad ids with spaces and drop their leading zeros; ``repaired_id`` undoes both.
    """
    references = {
        name: (
            df.withColumn("profile_id", F.expr(f"explode({PROFILE_IDS_SQL})"))
            if name == RESEARCH.name
            else df.filter("profile_id IS NOT NULL")
        )
        for name, df in records.items()
    }
    count_exprs = [f"count_if(dataset = '{name}') AS {name}_rows" for name in records]
    referenced_ids = (
        union_datasets(references, "profile_id")
        .groupBy("profile_id")
        .agg(*exprs(*count_exprs))
    )
    known_ids = profiles_df.select("profile_id").distinct()
    # Unrepairable ids keep their original value so that they do not all share one join key.
    normalized_id_sql = rf"""IF(trim(profile_id) RLIKE r'^\d{{1,{ID_DIGITS}}}\z',
                     lpad(trim(profile_id), {ID_DIGITS}, '0'), profile_id)"""
    orphans = referenced_ids.join(known_ids, "profile_id", "anti").withColumn(
        "mended", F.expr(normalized_id_sql)
    )
    repair_lookup = known_ids.selectExpr(
        "profile_id AS mended", "profile_id AS repaired_id"
    )
    return orphans.join(repair_lookup, "mended", "left").drop("mended")


def orphan_profile_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced profile ids missing from the supplement, with a repaired id where possible."""
    return find_orphan_ids(
        read_all_payments(spark, data_dir), profiles(spark, data_dir)
    )
