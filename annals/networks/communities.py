"""Community detection in the investigator collaboration network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import arg_max, exprs
from annals.networks.studies import StudyNetwork
from annals.operators.frames import union_all
from annals.operators.skew import salted_join
from annals.runtime import checkpoint_with_metrics
from annals.sources.records import read_research_payments


def propagate_labels(network: StudyNetwork, max_votes: int = 1000) -> DataFrame:
    """Assign each connected investigator a ``label`` using bipartite label propagation.

    Each study takes its members' most frequent label, weighted by that frequency. Each investigator then takes the
    label with the most weight across their studies. Ties go to the smallest label, so the result is deterministic.

    Iteration stops when no label changes. This is guaranteed, as each round either increases the sum of the studies'
    squared weights or only decreases labels. Raises an error if convergence takes more than ``max_votes`` rounds.
    """
    labels = network.strengths().selectExpr("profile_id", "profile_id AS label")
    for _ in range(max_votes):
        study_labels = (
            network.to_studies(labels)
            .groupBy("study_id", "label")
            .agg(F.expr("count(*) AS votes"))
            .groupBy("study_id")
            .agg(arg_max("label", "label", by="votes"), F.expr("max(votes) AS votes"))
        )
        candidate_labels = [
            network.to_people(study_labels).drop("study_id"),
            labels.selectExpr("profile_id", "label", "0L AS votes", "true AS held"),
        ]
        updated_labels = (
            union_all(candidate_labels)
            .groupBy("profile_id", "label")
            .agg(*exprs("sum(votes) AS votes", "max(held) AS held"))
            .groupBy("profile_id")
            .agg(
                arg_max("label", "label", by="votes"),
                F.expr("max(label) FILTER (WHERE held) AS old"),
            )
        )
        updated_labels, metrics = checkpoint_with_metrics(
            updated_labels, moved="count_if(label != old)"
        )
        labels = updated_labels.drop("old")
        if not metrics.get("moved"):
            return labels
    raise RuntimeError(f"The communities have not settled after {max_votes} votes")


def detect_communities(research_payments: DataFrame) -> DataFrame:
    """Return each connected investigator's ``community``, identified by its smallest profile ID, and its size."""
    with StudyNetwork(research_payments) as network:
        labels = propagate_labels(network)
    communities = labels.groupBy("label").agg(
        *exprs("min(profile_id) AS community", "count(*) AS community_size")
    )
    return salted_join(labels, communities, ["label"]).drop("label")


def investigator_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group investigators into communities of frequent collaborators."""
    return detect_communities(read_research_payments(spark, data_dir))
