"""Graph of investigators connected by shared studies.

Two investigators share an edge if they appear in the same study, weighted by the number of studies they
have in common. A study with n investigators produces O(n^2) edges, so edges are never materialized. Instead,
values are passed from investigators to studies and back, which costs one row per membership each way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.functions.payments import INVESTIGATORS_SQL
from annals.operators.skew import CachedSaltedJoin, find_hot_keys, salted_join
from annals.runtime import checkpoint


def explode_investigators(research: DataFrame) -> DataFrame:
    """Explode each research row into one (``study_id``, ``profile_id``) row per investigator."""
    return research.selectExpr(
        "study_id", f"explode({INVESTIGATORS_SQL}) AS profile_id"
    )


class StudyNetwork:
    """Membership graph of studies with at least two investigators. Use as a context manager."""

    def __init__(self, research: DataFrame):
        pairs = checkpoint(explode_investigators(research).dropna().distinct())
        self.hot_studies = find_hot_keys(pairs, ["study_id"])
        self.hot_people = find_hot_keys(pairs, ["profile_id"])
        study_sizes = (
            pairs.groupBy("study_id")
            .agg(F.expr("count(*) AS members"))
            .filter("members > 1")
        )
        self.memberships = checkpoint(
            salted_join(pairs, study_sizes, ["study_id"], hot=self.hot_studies)
        )
        membership_edges = self.memberships.select("study_id", "profile_id")
        self._by_person = CachedSaltedJoin(
            membership_edges, ["profile_id"], self.hot_people
        )
        self._by_study = CachedSaltedJoin(
            membership_edges, ["study_id"], self.hot_studies
        )

    def __enter__(self) -> "StudyNetwork":
        return self

    def __exit__(self, *_) -> None:
        self._by_person.release()
        self._by_study.release()

    def to_studies(self, investigators: DataFrame) -> DataFrame:
        """Join investigator rows to their studies, returning one row per membership."""
        return self._by_person.join(investigators)

    def to_people(self, studies: DataFrame) -> DataFrame:
        """Join study rows to their investigators, returning one row per membership."""
        return self._by_study.join(studies)

    def strengths(self) -> DataFrame:
        """Return each connected investigator's number of ``studies`` and ``strength`` (weighted degree)."""
        return self.memberships.groupBy("profile_id").agg(
            *exprs("count(*) AS studies", "sum(members - 1) AS strength")
        )
