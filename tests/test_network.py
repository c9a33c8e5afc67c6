"""Test tag co-occurrence and the graph algorithms built on it."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from tagtide.operators import cooccurrence
from tagtide.operators.cooccurrence import build_cooccurrence_network, count_tag_sets
from tagtide.operators.graph import (
    find_roots,
    connected_components,
    find_dense_communities,
    pagerank,
)
from tagtide.operators.network import Network
from tagtide.plans.network import (
    related_tags,
    tag_centrality,
    tag_communities,
    tag_groups,
    topic_boards,
)
from tagtide.sinks.scratch import store
from tagtide.sources.tables import read_messages
from tests.tables import (
    assert_matches_definition,
    at,
    to_multiset,
    get_first_deliveries,
    create_df,
    message,
    get_period_start,
    read_records,
    collect_records,
    rows,
    extract_tags,
    get_top_items,
    work_done,
)


def make_tagged_messages(tag_lists):
    return [message(i, 0, " ".join(tags)) for i, tags in enumerate(tag_lists)]


def build_cooccurrence_links(deliveries):
    pair_counts = Counter(
        pair
        for row in get_first_deliveries(deliveries)
        for pair in permutations(set(extract_tags(row["text"])), 2)
    )
    return [(*pair, count) for pair, count in pair_counts.items() if count > 1]


def symmetrize_links(links):
    return [link for a, b, weight in links for link in ((a, b, weight), (b, a, weight))]


def materialize_links(spark, links):
    return store(create_df(spark, "node long, neighbour long, weight long", links))


def partition(assignments):
    groups = defaultdict(set)
    for member, group in assignments:
        groups[group].add(member)
    return {frozenset(group) for group in groups.values()}


def assert_is_pagerank(result, links):
    node_index = {
        node: position for position, node in enumerate({link[0] for link in links})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for node, neighbour, weight in links:
        weights[node_index[node], node_index[neighbour]] = weight
    weighted_degrees = weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weighted_degrees,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    assert result.total() == len(node_index)
    for node, weight, score in result:
        assert (weight, score) == (
            weighted_degrees[node_index[node]],
            pytest.approx(exact_scores[node_index[node]], rel=0.01),
        )


def test_cooccurrence_is_exact_for_messages_with_many_tags(spark, data_folder):
    rng, tags = random.Random(3), [f"#{i}" for i in range(400)]
    tag_lists = [
        rng.sample(tags, size)
        for size in [2, 3, 16, 17, 17, 64, 65, 200, 200, 300] + [4] * 200
    ]
    deliveries = make_tagged_messages(tag_lists + tag_lists[3:7:3])
    tag_sets_df = store(
        count_tag_sets(
            read_messages(spark, data_folder(messages=deliveries + deliveries[:20]))
        )
    )
    assert rows(
        build_cooccurrence_network(tag_sets_df).anchored_links(len(tags), ["node"])
    ) == to_multiset(*build_cooccurrence_links(deliveries))


def test_large_tag_set_avoids_pair_explosion(spark, data_folder):
    tags = [f"#{i}" for i in range(50_000)]
    pairs = list(zip(tags[::2], tags[1::2]))
    tag_sets_df = store(
        count_tag_sets(
            read_messages(
                spark, data_folder(messages=make_tagged_messages([tags, *pairs]))
            )
        )
    )
    assert rows(
        build_cooccurrence_network(tag_sets_df).anchored_links(1, ["node"])
    ) == to_multiset(*symmetrize_links((*pair, 2) for pair in pairs))


@pytest.fixture(scope="module")
def crowded_dir(data_folder):
    """Write large overlapping repeated tag sets, larger and smaller one-off sets, and short messages with frequent tags."""
    rng, tags = random.Random(8), [f"#{i}" for i in range(520)]
    repeated_sets = [tags[:130]] * 2 + [tags[110:250]] * 3 + [tags[380:510]] * 2
    unique_sets = [rng.sample(tags[:380], size) for size in (40, 135, 150)]
    frequent_tags = rng.sample(tags, 60)
    small_sets = [rng.sample(frequent_tags, 2) for _ in range(400)] + [
        rng.sample(tags, 3) for _ in range(150)
    ]
    return data_folder(
        messages=make_tagged_messages(
            repeated_sets
            + unique_sets
            + small_sets
            + [[tag] for tag in frequent_tags[:20]] * 30
        )
    )


@pytest.mark.parametrize("query", [related_tags, tag_groups])
def test_queries_are_exact_for_repeated_large_tag_sets(spark, crowded_dir, query):
    assert_matches_definition(query(spark, crowded_dir).toArrow(), query, crowded_dir)


@pytest.mark.parametrize(
    "extras", [[[]] * 3, [["#x"], ["#y"], ["#z"]]], ids=["copies", "near-copies"]
)
def test_repeated_large_tag_sets_avoid_pair_explosion(spark, data_folder, extras):
    tags = sorted(f"#{i}" for i in range(50_000))
    data_dir = data_folder(
        messages=make_tagged_messages([tags + extra for extra in extras])
    )
    last_tag_rows = rows(related_tags(spark, data_dir).filter(f"tag = '{tags[-1]}'"))
    assert last_tag_rows == to_multiset(
        *[(tags[-1], rank, other, 3, 1.0) for rank, other in enumerate(tags[:5], 1)]
    )
    scores = [
        (row["weight"], row["score"])
        for row in collect_records(tag_centrality(spark, data_dir))
    ]
    assert scores == [(3 * 49_999, pytest.approx(1 / 50_000))] * 50_000
    assert rows(tag_groups(spark, data_dir).drop("tag")) == {(tags[0], 50_000): 50_000}
    assert rows(tag_communities(spark, data_dir).drop("tag")) == {
        (tags[0], 50_000, 3): 50_000
    }


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1, 1) for node in range(300)]
    star = [(1000, leaf, 1) for leaf in range(1001, 1500)]
    components_df = connected_components(
        materialize_links(spark, symmetrize_links([*chain, *star, (-1, -2, 1)]))
    )
    assert partition(rows(components_df)) == {
        frozenset(range(301)),
        frozenset(range(1000, 1500)),
        frozenset({-1, -2}),
    }


def test_long_chain_splits_into_contiguous_communities_in_few_iterations(
    spark, monkeypatch
):
    links_df = materialize_links(
        spark, symmetrize_links((node, node + 1, 2) for node in range(1000))
    )
    calls = []
    original_contracted = Network.contracted
    monkeypatch.setattr(
        Network,
        "contracted",
        lambda *args: calls.append(1) or original_contracted(*args),
    )
    communities = partition(rows(find_dense_communities(Network(links_df))))
    assert sum(map(len, communities)) == 1001
    assert all(
        1 < len(community) == max(community) - min(community) + 1
        for community in communities
    )
    assert len(calls) < 20


def test_pagerank_is_within_one_percent_on_graphs_that_converge_slowly(spark):
    chain = [(node, node + 1, 2**node) for node in range(40)]
    star = [(0, leaf, 2) for leaf in range(100, 600)]
    links = symmetrize_links([*chain, *star, (-1, -2, 10**9)])
    assert_is_pagerank(rows(pagerank(Network(materialize_links(spark, links)))), links)


def test_pagerank_does_not_collect_links_or_scores_to_driver(spark):
    def measure_collected_bytes(num_nodes):
        ring_expr = f"stack(2, id, (id + 1) % {num_nodes}, (id + 1) % {num_nodes}, id) AS (node, neighbour)"
        links_df = store(spark.range(num_nodes).selectExpr(ring_expr, "2L AS weight"))
        with work_done(spark) as metrics:
            assert (
                pagerank(Network(links_df))
                .filter(f"abs(score * {num_nodes} - 1) < 0.01")
                .count()
                == num_nodes
            )
        return metrics["bytes_collected"]

    assert measure_collected_bytes(100_000) < measure_collected_bytes(1000) + 1_000_000


@pytest.mark.parametrize("tables", ["awkward_dir", "crowded_dir", "sample_dir"])
def test_centrality_matches_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_is_pagerank(
        rows(tag_centrality(spark, data_dir)),
        build_cooccurrence_links(read_records(data_dir)),
    )


@pytest.fixture(scope="module")
def planted_topics(data_folder):
    """Build twelve five-tag topics in a weakly linked ring, plus a hub tag linked to all of them and an isolated tag."""
    topics = [[f"#{topic}-{member}" for member in range(5)] for topic in "abcdefghijkl"]
    tag_lists = [pair for topic in topics for pair in combinations(topic, 2)] * 6
    tag_lists += [(topics[i][1], topics[i - 1][2]) for i in range(12)] * 2
    tag_lists += [("#everywhere", tag) for topic in topics for tag in topic] * 2
    tag_lists += [topic[3:4] for topic in topics] * 5 + [["#alone"]] * 500 + [[]]
    return topics, data_folder(messages=make_tagged_messages(tag_lists))


def test_planted_topics_are_found_despite_a_hub(spark, planted_topics):
    topics, data_dir = planted_topics
    topic_by_tag = {
        row["tag"]: row["topic"]
        for row in collect_records(tag_communities(spark, data_dir))
    }
    del topic_by_tag["#everywhere"]
    assert topic_by_tag == {tag: topic[3] for topic in topics for tag in topic}


def test_topic_appears_once_per_leaderboard(spark, planted_topics):
    leaderboard = sorted(rows(topic_boards(spark, planted_topics[1])))
    assert leaderboard[0] == (at(0), "en", 1, "#alone", 500, 1, "#alone")
    assert leaderboard[-1][4:6] == (139, 5)
    assert len({topic[:2] for _, _, _, topic, *_ in leaderboard[2:]}) == 8


@pytest.mark.parametrize("sizes", [(3, 3), (3, 12, 12, 40, 200)])
def test_each_disjoint_clique_yields_one_topic_and_one_entry(spark, data_folder, sizes):
    cliques = [
        [f"#{clique_id}-{member:03}" for member in range(size)]
        for clique_id, size in enumerate(sizes)
    ]
    leaderboard_df = topic_boards(
        spark, data_folder(messages=make_tagged_messages(cliques * 2))
    )
    assert rows(leaderboard_df.select("topic", "tags")) == to_multiset(
        *[(clique[0], len(clique)) for clique in cliques]
    )


def test_topics_match_full_pair_expansion(spark, crowded_dir, monkeypatch):
    with_blocks = rows(tag_communities(spark, crowded_dir))
    monkeypatch.setattr(cooccurrence, "ORDINARY_TAGS", 1000)
    assert rows(tag_communities(spark, crowded_dir)) == with_blocks


def test_topic_boards_aggregate_by_deterministic_topic_assignments(spark, awkward_dir):
    topic_by_tag = {
        row["tag"]: row["topic"]
        for row in collect_records(tag_communities(spark, awkward_dir))
    }
    deliveries = read_records(awkward_dir)
    counts = defaultdict(Counter)
    assert topic_by_tag.keys() == {
        tag for tag, _, _ in build_cooccurrence_links(deliveries)
    }
    for row in deliveries:
        message_topics = [
            topic_by_tag.get(tag, tag) for tag in extract_tags(row["text"])
        ]
        counts[get_period_start(row["received_at"], 600), row["lang"]].update(
            message_topics
        )
    expected = [
        (*key, rank, *entry)
        for key in counts
        for rank, entry in enumerate(get_top_items(counts[key]), 1)
    ]
    assert rows(
        topic_boards(spark, awkward_dir).drop("tags", "lead_tag")
    ) == to_multiset(*expected)


def test_sample_topics_have_high_modularity(spark, sample_dir):
    topic_by_tag = {
        row["tag"]: row["topic"]
        for row in collect_records(tag_communities(spark, sample_dir))
    }
    links = build_cooccurrence_links(read_records(sample_dir))
    volumes = Counter()
    for tag, _, weight in links:
        volumes[topic_by_tag[tag]] += weight
    intra_topic_fraction = (
        sum(
            weight
            for tag, other, weight in links
            if topic_by_tag[tag] == topic_by_tag[other]
        )
        / volumes.total()
    )
    assert (
        intra_topic_fraction
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.7
    )


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1100)]
    cycles = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        *[(node, node + 1) for node in range(-40, -4)],
    ]
    roots_df = find_roots(
        store(create_df(spark, "node long, parent long", chain + cycles))
    )
    assert rows(roots_df) == to_multiset(*[(node, 0, node) for node, _ in chain])
