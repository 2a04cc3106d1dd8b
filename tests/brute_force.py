"""Slow and obvious versions of what the jobs do cleverly."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable

from annals.datasets import INVESTIGATOR_COLUMNS
from tests.compare import run_sql


def read_rows(data_dir: str, table: str) -> list[dict]:
    columns, rows = run_sql(data_dir, f"SELECT * FROM {table}")
    return [dict(zip(columns, row, strict=True)) for row in rows]


def find_connected_components(links: Iterable[tuple[str, str]]) -> dict[str, str]:
    """The least id of each linked id's component."""
    groups = {}
    for a, b in links:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def edit_distance(a: str, b: str) -> int:
    above = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        row = [i]
        for j, right in enumerate(b, start=1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (left != right)))
        above = row
    return above[-1]


def count_shared_studies(research: Iterable[dict]) -> Counter:
    """The number of common studies of each ordered pair of investigators."""
    teams = defaultdict(set)
    for row in research:
        if row["study_id"] is not None:
            teams[row["study_id"]] |= {
                row[column] for column in INVESTIGATOR_COLUMNS
            } - {None}
    return Counter(
        pair for team in teams.values() for pair in itertools.permutations(team, 2)
    )


def modularity(links: Counter, community: dict[str, str]) -> float:
    whole = links.total()
    inside = 0
    volumes = Counter()
    for (a, b), weight in links.items():
        volumes[community[a]] += weight
        inside += weight * (community[a] == community[b])
    return inside / whole - sum((volume / whole) ** 2 for volume in volumes.values())
