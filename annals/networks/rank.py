"""Investigator centrality, computed as weighted PageRank over shared studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.networks.partners import count_partners
from annals.networks.studies import StudyNetwork
from annals.runtime import checkpoint_with_metrics, run_concurrently
from annals.sources.records import read_research_payments

_MAX_ITERATIONS = 500
_STATE_COLUMNS = ("studies", "strength", "share", "residual", "direction", "image")


def page_rank(
    network: StudyNetwork, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each connected investigator's ``strength`` and PageRank ``score`` to a relative ``tolerance``.

    Scores have a mean of 1. With ``share`` = score / strength, they solve the linear system

        strength * share - damping * (edge weights @ share) = 1 - damping

    The graph is undirected, so the conjugate gradient method applies and needs about a quarter as many
    passes as power iteration. The Chronopoulos-Gear variant used here computes both dot products in a
    single pass. A residual below ``tolerance * (1 - damping)`` bounds the error of every score.
    """
    state = network.strengths().selectExpr(
        "*",
        "0D AS share",
        f"1D - {damping}D AS residual",
        "0D AS direction",
        "0D AS image",
    )
    alpha = prev_gamma = None
    for _ in range(_MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            _with_matrix_product(network, state, damping),
            gamma="sum(residual * residual / strength)",
            delta="sum(product * residual / strength)",
            worst="coalesce(max(abs(residual)), 0)",
        )
        if metrics.get("worst", 0) <= tolerance * (1 - damping):
            return state.selectExpr(
                "profile_id", "strength", "share * strength AS score"
            )
        gamma, delta = metrics["gamma"], metrics["delta"]
        beta = 0.0 if alpha is None else gamma / prev_gamma
        alpha = gamma / (delta if alpha is None else delta - beta * gamma / alpha)
        prev_gamma = gamma
        direction = f"(residual / strength + {beta}D * direction)"
        image = f"(product + {beta}D * image)"
        state = state.selectExpr(
            "profile_id",
            "studies",
            "strength",
            f"share + {alpha}D * {direction} AS share",
            f"residual - {alpha}D * {image} AS residual",
            f"{direction} AS direction",
            f"{image} AS image",
        )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps"
    )


def rank_investigators(research_df: DataFrame) -> DataFrame:
    """Return each connected investigator's partner count, strength (weighted degree) and PageRank."""
    with StudyNetwork(research_df) as network:
        partners, ranks = run_concurrently(
            research_df.sparkSession,
            lambda job: job(network),
            [count_partners, page_rank],
        )
    return partners.join(ranks, "profile_id")


def investigator_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read research payments and score investigators by centrality in the shared-study network."""
    return rank_investigators(read_research_payments(spark, data_dir))


def _with_matrix_product(
    network: StudyNetwork, state: DataFrame, damping: float
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the vector residual / strength.

    The study totals include an investigator's own value once per study, so that contribution is subtracted.
    """
    study_messages = network.to_studies(
        state.selectExpr("profile_id", "residual / strength AS value")
    )
    study_totals = study_messages.groupBy("study_id").agg(F.expr("sum(value) AS value"))
    investigator_messages = network.to_people(study_totals).select(
        "profile_id", "value"
    )
    aggregated_df = (
        state.unionByName(investigator_messages, allowMissingColumns=True)
        .groupBy("profile_id")
        .agg(
            *exprs(
                *(f"sum({column}) AS {column}" for column in (*_STATE_COLUMNS, "value"))
            )
        )
    )
    product_sql = (
        f"residual - {damping}D * (value - studies * residual / strength) AS product"
    )
    return aggregated_df.selectExpr("profile_id", *_STATE_COLUMNS, product_sql)
