import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from annals.datasets import INVESTIGATOR_COLUMNS
from annals.networks.communities import (
    detect_communities,
    investigator_communities,
    propagate_labels,
)
from annals.networks.hops import distance_to_owners
from annals.networks.partners import count_partners
from annals.networks.rank import investigator_rank
from annals.networks.studies import StudyNetwork
from annals.runtime import local_frame
from annals.sources.records import read_research_payments
from tests.brute_force import (
    find_connected_components,
    modularity,
    read_rows,
    count_shared_studies,
)
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scores_match_exact_pagerank_solution(spark, data_dir):
    edges = count_shared_studies(read_rows(data_dir, "research_records"))
    investigators = sorted({a for a, _ in edges})
    weights = np.array([[edges[a, b] for b in investigators] for a in investigators])
    coefficients = np.eye(len(investigators)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(investigators), 0.15))

    actual = collect_sorted_rows(investigator_rank(spark, data_dir))
    expected = zip(
        investigators, (weights > 0).sum(axis=1), weights.sum(axis=1), strict=True
    )
    assert [row[:3] for row in actual] == list(expected)
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-6)


@pytest.mark.parametrize("small_study", [0, 4])
def test_partner_counts_are_exact_for_any_study_size_threshold(
    spark, no_broadcast, odd_dir, small_study
):
    expected = Counter(
        a for a, _ in count_shared_studies(read_rows(odd_dir, "research_records"))
    )
    with StudyNetwork(read_research_payments(spark, odd_dir)) as network:
        assert (
            dict(collect_sorted_rows(count_partners(network, small_study))) == expected
        )


def test_partner_counts_are_exact_with_study_and_investigator_skew(spark, no_broadcast):
    rng = random.Random(1)
    studies = ["huge"] * 30 + ["second"] * 10 + [f"s{i}" for i in range(60)]
    investigators = ["everywhere"] * 60 + [None] + [f"p{i}" for i in range(150)]
    columns = ["study_id", *INVESTIGATOR_COLUMNS]
    rows = [(rng.choice(studies), *rng.choices(investigators, k=3)) for _ in range(300)]
    edges = count_shared_studies([dict(zip(columns, row, strict=True)) for row in rows])
    research_df = local_frame(
        spark, rows, ", ".join(f"{column} string" for column in columns)
    )
    with StudyNetwork(research_df) as network:
        assert dict(
            collect_sorted_rows(count_partners(network, small_study=7))
        ) == Counter(a for a, _ in edges)


def test_hops_have_no_upper_limit(spark):
    length = 40
    chain = [(f"s{n}", f"p{n:02d}", f"p{n + 1:02d}", None) for n in range(length)]
    investigator_schema = ", ".join(
        f"investigator_{n}_profile_id string" for n in (1, 2, 3)
    )
    research_df = local_frame(
        spark,
        [*chain, (None, "p00", "alone", None)],
        f"study_id string, {investigator_schema}",
    )
    owners_df = local_frame(
        spark, [("p00",), (None,), ("no investigator",)], "profile_id string"
    )
    assert collect_sorted_rows(distance_to_owners(research_df, owners_df)) == [
        ("alone", None, None),
        *((f"p{n:02d}", n, "p00") for n in range(length + 1)),
    ]


def test_communities_are_labeled_by_min_member_id_and_never_span_components(
    spark, data_dir
):
    edges = count_shared_studies(read_rows(data_dir, "research_records"))
    assignments = collect_sorted_rows(investigator_communities(spark, data_dir))
    members = defaultdict(list)
    components = find_connected_components(edges)
    for profile_id, community, _ in assignments:
        members[community].append(profile_id)
    assert [profile_id for profile_id, _, _ in assignments] == sorted(components)
    for profile_id, community, size in assignments:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert components[profile_id] == components[community]


def test_communities_have_high_modularity_and_are_deterministic(spark, sample_dir):
    assignments = collect_sorted_rows(investigator_communities(spark, sample_dir))
    edges = count_shared_studies(read_rows(sample_dir, "research_records"))
    assert (
        modularity(
            edges, {profile_id: community for profile_id, community, _ in assignments}
        )
        >= 0.6
    )
    assert (
        collect_sorted_rows(
            detect_communities(read_research_payments(spark, sample_dir).repartition(5))
        )
        == assignments
    )


def test_label_propagation_raises_when_not_converged(spark, sample_dir):
    with StudyNetwork(
        read_research_payments(spark, sample_dir)
    ) as network, pytest.raises(RuntimeError):
        propagate_labels(network, max_votes=1)
