"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from forgelens.graph import overlap, similarity
from forgelens.graph.communities import developer_communities
from forgelens.graph.components import collaboration_components
from forgelens.graph.core import collaboration_core
from forgelens.graph.distance import collaboration_distance
from forgelens.graph.influence import repo_influence_rank
from forgelens.scratch import Scratch
from tests.support import to_multiset, event, create_df


def make_sparse_graph() -> set[tuple[int, int]]:
    """Build random edges plus a bot, a chain and isolated components. Actor and repo IDs overlap."""
    rng = random.Random(4)
    links = {(rng.randint(1, 150), rng.randint(1, 100)) for _ in range(330)}
    links |= {(500, repo) for repo in range(1, 40)}
    links |= {(600 + i, 600 + i + offset) for i in range(4) for offset in (0, 1)} | {
        (600, 1)
    }
    return links | {(700, 2**40), (701, 2**40), (702, 702)}


def make_team_graph() -> set[tuple[int, int]]:
    """Build teams with varying overlap, plus four bots active in most repositories."""
    rng = random.Random(5)
    links = set(product(range(901, 905), range(1, 61)))
    for repo in range(1, 71):
        team = range(1 + repo % 6 * 12, 16 + repo % 6 * 12)
        links |= {(actor, repo) for actor in rng.sample(team, rng.randint(1, 15))}
    return links


PARAMETRIZE_GRAPHS = pytest.mark.parametrize(
    "links", [make_sparse_graph(), set()], ids=["sparse", "empty"]
)


def edges_to_events(spark, links):
    """Create two push events per edge, plus rows with an unknown ID that must not form edges."""
    unknown_id_events = [
        event(actor=0, repo=1),
        event(actor=0, repo=702),
        event(actor=1, repo=0),
    ]
    return create_df(
        spark,
        [event(actor=actor, repo=repo) for actor, repo in links] * 2
        + unknown_id_events,
    )


def group_actors_by_repo(links) -> dict[int, set[int]]:
    actors_by_repo = defaultdict(set)
    for actor, repo in links:
        actors_by_repo[repo].add(actor)
    return actors_by_repo


def search(actors_by_repo, source) -> dict[int, tuple[int, int | None]]:
    visited = {source: (0, None)}
    frontier = [source]
    hops = 0
    while frontier:
        hops += 1
        discovered = {}
        for parent, candidate in product(
            sorted(frontier), actors_by_repo.keys() - visited.keys()
        ):
            if actors_by_repo[parent] & actors_by_repo[candidate]:
                discovered.setdefault(candidate, (hops, parent))
        visited |= discovered
        frontier = list(discovered)
    return visited


@PARAMETRIZE_GRAPHS
def test_connected_components_match_bfs(spark, links):
    actors_by_repo = group_actors_by_repo(links)
    expected = []
    for repo in actors_by_repo:
        component = search(actors_by_repo, repo)
        actors = set().union(*(actors_by_repo[other] for other in component))
        expected.append((repo, min(component), len(component), len(actors)))
    assert to_multiset(
        collaboration_components(edges_to_events(spark, links))
    ) == to_multiset(expected)


def test_long_chain_forms_single_component(spark):
    chain = {(i, i + offset) for i in range(1, 3_000) for offset in (0, 1)}
    components_df = collaboration_components(edges_to_events(spark, chain))
    assert to_multiset(components_df.drop("repo_id")) == Counter(
        {(1, 3_000, 2_999): 3_000}
    )


@PARAMETRIZE_GRAPHS
def test_distance_matches_bfs(spark, links):
    actors_by_repo = group_actors_by_repo(links)
    repos_by_degree = sorted(
        actors_by_repo, key=lambda repo: (-len(actors_by_repo[repo]), repo)
    )
    visited = search(actors_by_repo, repos_by_degree[0]) if repos_by_degree else {}
    expected = [(repo, *visited.get(repo, (None, None))) for repo in actors_by_repo]
    assert to_multiset(
        collaboration_distance(edges_to_events(spark, links))
    ) == to_multiset(expected)


@PARAMETRIZE_GRAPHS
def test_core_matches_iterative_pruning(spark, links):
    def compute_degrees(edges):
        return Counter(
            node for actor, repo in edges for node in (("actor", actor), ("repo", repo))
        )

    core, previous = links, None
    while core != previous:
        core_degrees, previous = compute_degrees(core), core
        core = {
            (a, r)
            for a, r in core
            if core_degrees["actor", a] >= 2 and core_degrees["repo", r] >= 3
        }
    expected = [
        (*node, degree, compute_degrees(links)[node])
        for node, degree in core_degrees.items()
    ]
    assert bool(expected) == bool(links)
    assert to_multiset(
        collaboration_core(edges_to_events(spark, links))
    ) == to_multiset(expected)


@PARAMETRIZE_GRAPHS
@pytest.mark.parametrize("iterations", [3, 20])
def test_influence_matches_reference_pagerank(spark, links, iterations):
    adjacency = defaultdict(list)
    for actor, repo in links:
        adjacency["actor", actor].append(("repo", repo))
        adjacency["repo", repo].append(("actor", actor))
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    rows = repo_influence_rank(edges_to_events(spark, links), iterations).collect()
    assert {row.repo_id: row.actor_count for row in rows} == Counter(
        repo for _, repo in links
    )
    assert [row.influence for row in rows] == pytest.approx(
        [scores["repo", row.repo_id] for row in rows], rel=1e-12
    )


def brute_force_repo_pairs(links, min_size):
    for (repo_a, actors_a), (repo_b, actors_b) in combinations(
        sorted(group_actors_by_repo(links).items()), 2
    ):
        if min(len(actors_a), len(actors_b)) >= min_size:
            shared_count = len(actors_a & actors_b)
            yield repo_a, repo_b, shared_count, len(actors_a), len(
                actors_b
            ), shared_count / len(actors_a | actors_b)


@pytest.mark.parametrize("block_repos", [3, 1_000])
def test_shared_member_pairs_match_brute_force(spark, monkeypatch, block_repos):
    monkeypatch.setattr(overlap, "_BLOCK_REPOS", block_repos)
    links = make_team_graph()
    expected = [pair for pair in brute_force_repo_pairs(links, 11) if pair[2] >= 5]
    actual_df = overlap.shared_member_repo_pairs(edges_to_events(spark, links))
    assert to_multiset(actual_df) == to_multiset(expected) != to_multiset([])


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5, 1.0])
def test_similar_repos_match_brute_force(spark, min_jaccard):
    links = make_team_graph()
    expected = [
        (*pair[:3], pair[-1])
        for pair in brute_force_repo_pairs(links, 5)
        if pair[-1] >= min_jaccard
    ]
    actual_df = similarity.similar_repos(edges_to_events(spark, links), min_jaccard)
    assert to_multiset(actual_df) == to_multiset(expected) != to_multiset([])


def test_bots_in_every_repo_generate_no_candidate_pairs(spark):
    """A naive self-join would produce 1.8 billion repository pairs for each of the three bots."""
    events_df = spark.range(1, 60_001).selectExpr(
        "id AS repo_id",
        "explode(array(1, 2, 3, 10 + id DIV 2, 100000 + id)) AS actor_id",
    )
    assert similarity.similar_repos(events_df).count() == 29_999


def test_bot_dominated_repos_generate_only_viable_candidate_pairs(spark):
    """Two repos have identical actors, and one is small enough to match all others on bots alone."""
    human_actors_expr = (
        "transform(sequence(1, if(id = 60000, 1, 3)), n -> 10 * greatest(id, 2) + n)"
    )
    links_df = spark.range(1, 60_001).selectExpr(
        "id AS repo_id",
        f"explode(concat(array(1, 2, 3, 4), {human_actors_expr})) AS actor_id",
    )
    with Scratch(spark) as scratch:
        degrees_df = overlap.add_node_degrees(links_df, 5)
        assert (
            similarity.generate_candidate_pairs(degrees_df, 0.5, scratch).count()
            == 4 * 59_999 + 3
        )
    jaccard_counts_df = similarity.similar_repos(links_df).groupBy("jaccard").count()
    assert to_multiset(jaccard_counts_df) == to_multiset([(0.5, 59_999), (1.0, 1)])


def test_distance_and_core_converge_on_chain(spark):
    chain = {(i, i + offset) for i in range(1, 12) for offset in (0, 1)}
    links = chain | set(product((50, 51), (1, 99)))
    expected = [
        (repo, *hops_and_parent)
        for repo, hops_and_parent in search(group_actors_by_repo(links), 1).items()
    ]
    assert to_multiset(
        collaboration_distance(edges_to_events(spark, links))
    ) == to_multiset(expected)
    core_df = collaboration_core(edges_to_events(spark, links), actors_per_repo=2).drop(
        "node_kind"
    )
    assert to_multiset(core_df) == to_multiset(
        [(50, 2, 2), (51, 2, 2), (1, 2, 3), (99, 2, 2)]
    )


def test_communities_merge_while_modularity_improves(spark):
    ring = {(i, (i + offset) % 40 + 1) for i in range(1, 41) for offset in (0, 1)}
    communities_df = developer_communities(
        edges_to_events(spark, ring), resolution=1e-3
    )
    assert to_multiset(communities_df.select("community_id", "community_devs")) == {
        (1, 40): 40
    }


def test_communities_recover_teams_connected_by_bot_and_popular_repo(spark):
    rng = random.Random(6)
    teams = {team: range(team * 100, team * 100 + 10) for team in range(1, 13)}
    links = {(9_999, 7_777)}
    for team, actors in teams.items():
        repos = range(team * 10, team * 10 + 4)
        links |= {(actor, repo) for actor in actors for repo in rng.sample(repos, 3)}
        links |= {(1, repos[0]), (actors[0], 1), (actors[1], 1)}
    rows_by_actor = {
        row.actor_id: row
        for row in developer_communities(edges_to_events(spark, links)).collect()
    }

    assert rows_by_actor.keys() == {actor for actor, _ in links}
    team_labels = [
        {rows_by_actor[actor].community_id for actor in actors}
        for actors in teams.values()
    ]
    assert all(len(labels) == 1 for labels in team_labels)
    assert len(set().union(*team_labels)) == len(teams)
    community_sizes = Counter(row.community_id for row in rows_by_actor.values())
    assert all(
        row.community_devs == community_sizes[row.community_id]
        for row in rows_by_actor.values()
    )
    assert (rows_by_actor[9_999].community_id, rows_by_actor[9_999].inside_share) == (
        9_999,
        None,
    )
    assert rows_by_actor[105].inside_share == 1


def test_empty_graph_has_no_communities_or_similar_repos(spark):
    events_df = edges_to_events(spark, set())
    assert developer_communities(events_df).isEmpty()
    assert similarity.similar_repos(events_df).isEmpty()
