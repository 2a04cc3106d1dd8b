"""Profile entity resolution using explicit links and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import total
from annals.operators.components import connected_components
from annals.operators.frames import union_all
from annals.operators.near_text import find_similar_text_pairs
from annals.operators.skew import find_hot_keys, salted_join
from annals.runtime import checkpoint
from annals.sources.records import read_general_payments, profiles

_LINKED_IDS_SQL = "array(associated_profile_id_1, associated_profile_id_2)"


def assign_master_profiles(profiles_df: DataFrame) -> DataFrame:
    """Map each profile to the minimum profile ID in its connected component.

    Links are undirected, and links to unknown profiles are ignored.
    """
    profile_ids = profiles_df.select("profile_id").distinct()
    links = profiles_df.selectExpr(
        "profile_id AS source", f"explode({_LINKED_IDS_SQL}) AS profile_id"
    )
    valid_links = salted_join(links.dropna(), profile_ids, ["profile_id"], "semi")
    components = connected_components(valid_links).withColumnRenamed(
        "node", "profile_id"
    )
    return profile_ids.join(components, "profile_id", "left").selectExpr(
        "profile_id", "coalesce(root, profile_id) AS master_profile_id"
    )


def compute_person_totals(profiles_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each profile with its master profile ID, group size and group payment total."""
    profile_totals = payments.groupBy("profile_id").agg(F.expr("sum(amount) AS amount"))
    members = checkpoint(
        assign_master_profiles(profiles_df).join(profile_totals, "profile_id", "left")
    )
    group_totals = members.groupBy("master_profile_id").agg(
        F.expr("count(*) AS group_size"), total("group_total")
    )
    return salted_join(
        members, group_totals, ["master_profile_id"], spread_by=["profile_id"]
    ).select("profile_id", "master_profile_id", "group_size", "group_total")


def find_similar_profiles(profiles_df: DataFrame) -> DataFrame:
    """Find profile pairs with the same five-digit ZIP code and a name edit distance of at most two.

    Names are deduplicated before matching, then joined back to their profiles.
    """
    normalized_profiles = (
        profiles_df.filter("trim(first_name) != '' AND trim(last_name) != ''")
        .selectExpr(
            "profile_id",
            "left(trim(zip), 5) AS block",
            "concat(lower(trim(first_name)), ' ', lower(trim(last_name))) AS text",
            f"{_LINKED_IDS_SQL} AS links",
        )
        .filter(r"block RLIKE r'^\d{5}\z'")
        .distinct()
    )
    candidates = checkpoint(normalized_profiles)
    join_keys = ["block", "text"]
    duplicate_names = candidates.groupBy(*join_keys).count().filter("count > 1")
    name_matches = union_all(
        [
            find_similar_text_pairs(candidates),
            duplicate_names.selectExpr(
                "block", "text AS text_a", "text AS text_b", "0 AS distance"
            ),
        ]
    )
    hot_keys = find_hot_keys(candidates, join_keys)
    left_matches = salted_join(
        candidates,
        name_matches.withColumnRenamed("text_a", "text"),
        join_keys,
        hot=hot_keys,
    )
    left_matches = left_matches.selectExpr(
        "block",
        "text_b AS text",
        "distance",
        "profile_id AS other_id",
        "links AS other_links",
    )
    return (
        salted_join(candidates, left_matches, join_keys, hot=hot_keys)
        .filter("distance > 0 OR profile_id < other_id")
        .selectExpr(
            "least(profile_id, other_id) AS profile_a",
            "greatest(profile_id, other_id) AS profile_b",
            "block AS zip5",
            "distance",
            """(array_contains(links, other_id) OR array_contains(other_links, profile_id)) IS TRUE
               AS already_linked""",
        )
    )


def merge_linked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked profiles by person and sum each person's general payments."""
    return compute_person_totals(
        profiles(spark, data_dir), read_general_payments(spark, data_dir)
    )


def match_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate profiles by fuzzy name matching within each ZIP code."""
    return find_similar_profiles(profiles(spark, data_dir))
