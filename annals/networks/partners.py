"""Exact counts of each investigator's distinct study partners (node degree)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.networks.studies import StudyNetwork
from annals.operators.frames import union_all
from annals.operators.skew import Lookup, salted_join
from annals.runtime import checkpoint

SMALL_STUDY_THRESHOLD = 64

# A 128-bit hash of a set of studies, so that no row has to hold an unbounded list of study IDs.
_FINGERPRINT = (
    "concat_ws(':', bit_xor(xxhash64(1, study_id)), bit_xor(xxhash64(2, study_id)))"
)


def count_partners(
    network: StudyNetwork, small_study: int = SMALL_STUDY_THRESHOLD
) -> DataFrame:
    """Count the distinct ``partners`` of each connected investigator.

    Partners in an investigator's largest study are counted from its size, so even a study containing
    everyone generates no pairs. Their other large studies are bitmaps split into 64-bit words, which are
    ORed once per equivalence class of investigators with the same large studies. Pairs are enumerated
    only for small studies, and counted only if none of those large studies has set the partner's bit.
    """
    large_memberships = network.memberships.filter(f"members > {small_study}")
    classes = large_memberships.groupBy("profile_id").agg(
        *exprs(
            f"{_FINGERPRINT} AS class",
            "max(struct(members, study_id)).study_id AS largest",
            "max(members) - 1 AS partners",
        )
    )
    # Sort so that investigators with the same studies get adjacent bit positions and each bitmap spans few words.
    sorted_classes = checkpoint(classes).orderBy("largest", "class", "profile_id")
    investigators = checkpoint(
        sorted_classes.withColumn("number", F.monotonically_increasing_id())
    ).selectExpr(
        "profile_id",
        "class",
        "largest",
        "partners",
        "shiftright(number, 6) AS word",
        "shiftleft(1L, int(number & 63)) AS bit",
    )
    keys = investigators.drop("partners")
    indexed_memberships = checkpoint(
        salted_join(large_memberships, keys, ["profile_id"], hot=network.hot_people)
    )
    bitmaps = checkpoint(
        indexed_memberships.groupBy("study_id", "word").agg(
            F.expr("bit_or(bit) AS bits")
        )
    )
    largest_lookup = Lookup(
        bitmaps.selectExpr("study_id AS largest", "word", "bits AS counted"),
        ["largest", "word"],
    )

    other_studies = (
        indexed_memberships.filter("study_id != largest")
        .select("class", "largest", "study_id")
        .distinct()
    )
    other_bitmaps = salted_join(
        bitmaps, other_studies, ["study_id"], hot=network.hot_studies
    )
    class_bitmaps = checkpoint(
        other_bitmaps.groupBy("class", "largest", "word").agg(
            F.expr("bit_or(bits) AS bits")
        )
    )
    extra_counts = (
        largest_lookup.join(class_bitmaps, "left")
        .groupBy("class")
        .agg(F.expr("sum(bit_count(bits & ~coalesce(counted, 0))) AS partners"))
    )

    small_memberships = network.memberships.filter(f"members <= {small_study}")
    pairs = _find_colleagues(
        salted_join(
            small_memberships, keys, ["profile_id"], "left", hot=network.hot_people
        )
    )
    pair_bits = Lookup(class_bitmaps.drop("largest"), ["class", "word"]).join(
        largest_lookup.join(pairs, "left"), "left"
    )
    uncounted = pair_bits.filter(
        "(coalesce(bit, 0) & (coalesce(counted, 0) | coalesce(bits, 0))) = 0"
    )
    count_dfs = [
        investigators,
        Lookup(extra_counts, ["class"]).join(keys),
        uncounted.withColumn("partners", F.lit(1)),
    ]
    partial_counts = union_all(
        [df.select("profile_id", "partners") for df in count_dfs]
    )
    return partial_counts.groupBy("profile_id").agg(F.expr("sum(partners) AS partners"))


def _find_colleagues(small_memberships: DataFrame) -> DataFrame:
    """Return distinct investigator-colleague pairs in small studies, with the colleague's ``word`` and ``bit``."""
    return checkpoint(
        small_memberships.groupBy("study_id")
        .agg(
            F.expr(
                "collect_list(struct(profile_id, class, largest, word, bit)) AS team"
            )
        )
        .selectExpr("team", "inline(team)")
        .selectExpr("profile_id", "class", "largest", "explode(team) AS other")
        .filter("other.profile_id != profile_id")
        .selectExpr(
            "profile_id",
            "class",
            "largest",
            "other.profile_id AS colleague",
            "other.word",
            "other.bit",
        )
        .distinct()
    )
