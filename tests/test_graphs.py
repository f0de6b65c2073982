"""Test graph algorithms against Python references and graphs with known optimal partitions."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import pytest

from celltrail.graphs import clustering, networks
from celltrail.graphs.clustering import balanced_parts, communities
from celltrail.graphs.contraction import to_undirected
from celltrail.graphs.ranking import page_rank
from celltrail.graphs.traversal import connected_components
from celltrail.schemas import CALLS, EVENTS
from tests.support import make_call, make_events, make_feed_df, make_df


def make_answered_calls(pairs) -> list[dict]:
    """Build an answered call for each synthetic (caller, callee) pair."""
    return [
        make_call(call_id, 1, 9, f"+{caller}", to_phone_enc=f"00{callee}", answer_ts=2)
        for call_id, (caller, callee) in enumerate(pairs)
    ]


def modularity(pairs, get_community) -> float:
    volumes = Counter(get_community(phone) for pair in pairs for phone in pair)
    internal_edges = sum(
        get_community(caller) == get_community(callee) for caller, callee in pairs
    )
    return internal_edges / len(pairs) - sum(
        (volume / 2 / len(pairs)) ** 2 for volume in volumes.values()
    )


def test_connected_components_on_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *pairwise(chain),
        *((1_500, leaf) for leaf in range(1_000, 1_200)),
        (2_000, 2_000),
    ]
    expected = dict.fromkeys(chain, -300) | dict.fromkeys(
        [*range(1_000, 1_200), 1_500], 1_000
    )
    expected |= {2_000: 2_000, 2_001: 2_001}

    components_df = connected_components(
        make_df(spark, "node long", [(node,) for node in expected]),
        make_df(spark, "src long, dst long", edges + edges[:50]),
    )
    rows = sorted(components_df.collect())
    min_nodes = {}
    actual = [(node, min_nodes.setdefault(component, node)) for node, component in rows]
    assert actual == sorted(expected.items())


def test_page_rank_with_sharded_hub(spark):
    edges = [(0, leaf, leaf % 3 + 1) for leaf in range(1, 30)]
    edges += [(1, 0, 5), (2, 0, 1), (2, 3, 1), (30, 0, 2)]
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(range(31), 1 / 31)
    for _ in range(3):
        dangling_share = (
            sum(score for node, score in scores.items() if not out_weights[node]) / 31
        )
        contributions = dict.fromkeys(scores, dangling_share)
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / 31 + 0.85 * amount for node, amount in contributions.items()
        }

    edges_df = make_df(spark, "src long, dst long, weight long", edges)
    ranks_df = page_rank(edges_df, iterations=3, edges_per_shard=4)
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(scores)


def test_community_detection_recovers_planted_communities(spark):
    rng = random.Random(2)
    groups = [
        [f"{group}{member:02}" for member in range(25)] for group in range(10, 22)
    ]
    all_phones = [phone for group in groups for phone in group]
    pairs = [rng.sample(group, 2) for group in groups for _ in range(70)]
    pairs += [rng.sample(all_phones, 2) for _ in range(150)]
    pairs += [("9900", phone) for phone in all_phones[::3]] + [
        ("8801", "8802"),
        ("7701", "7702"),
    ]
    ignored_legs = make_answered_calls([("1000", "1000"), ("1000", "anonymous")]) + [
        make_call(1, 1, 9, "+5"),
        {},
    ]

    legs_df = make_feed_df(spark, CALLS, make_answered_calls(pairs) * 2 + ignored_legs)
    rows = networks.detect_phone_communities(legs_df).collect()
    call_counts = Counter(phone for pair in pairs for phone in pair)
    assert sorted((row.phone, row.calls) for row in rows) == sorted(call_counts.items())

    community_by_phone = {row.phone: row.community for row in rows}
    members = defaultdict(set)
    for phone, label in community_by_phone.items():
        members[label].add(phone)
    assert all(label == min(phones) for label, phones in members.items())
    assert members["8801"] == {"8801", "8802"} and members["7701"] == {"7701", "7702"}
    assert modularity(pairs, community_by_phone.get) >= 0.9 * modularity(
        pairs, lambda phone: phone[:2]
    )


def test_detects_large_communities_despite_slow_modularity_gain(spark):
    rng, size = random.Random(4), 5_000
    pairs = [
        (offset + rng.randrange(size), rng.randrange(*dst_range))
        for offset in range(0, 8 * size, size)
        for dst_range in rng.choices(
            [(offset, offset + size), (8 * size,)], [3, 1], k=10 * size
        )
    ]
    edges_df = make_df(
        spark, "src long, dst long, weight long", [(*pair, 1) for pair in pairs]
    )
    community_by_node = dict(
        communities(to_undirected(edges_df)).select("node", "community").collect()
    )
    assert modularity(pairs, lambda node: node // size) > 0.6
    assert modularity(pairs, community_by_node.get) >= 0.4


def test_sweeps_evaluate_only_candidate_nodes_without_changing_result(
    spark, monkeypatch
):
    rng, size = random.Random(8), 100
    pairs = [
        (offset + rng.randrange(size), rng.randrange(*dst_range))
        for offset in range(0, 8 * size, size)
        for dst_range in rng.choices(
            [(offset, offset + size), (8 * size,)], [9, 1], k=2 * size
        )
    ]
    directed_df = make_df(
        spark, "src long, dst long, weight long", [(*pair, 1) for pair in pairs]
    )
    edges_df = to_undirected(directed_df)
    edge_counts = []
    original_pulls = clustering._pulls
    monkeypatch.setattr(
        clustering,
        "_pulls",
        lambda *args: edge_counts.append(args[0].count()) or original_pulls(*args),
    )
    monkeypatch.setattr(clustering, "_FEW_NODES", 5 * size, raising=False)
    pruned_result = sorted(communities(edges_df).collect())
    num_sweeps = len(edge_counts)
    assert num_sweeps > 3 and sum(edge_counts) < num_sweeps * edges_df.count() * 2 / 3

    monkeypatch.setattr(clustering, "_FEW_NODES", -1)
    assert sorted(communities(edges_df).collect()) == pruned_result
    assert edge_counts[num_sweeps:] == [edges_df.count()] * num_sweeps


def test_multilevel_partitioning_cuts_chain_only_at_lightest_edge(spark):
    # Weights follow a ruler sequence so that each of the 11 coarsening levels merges only pairs.
    chain = random.Random(5).sample(range(9_000), 2**11)
    edges = [
        (*pair, 2**11 // (i & -i)) for i, pair in enumerate(pairwise(chain), start=1)
    ]
    partitions_df = balanced_parts(
        make_df(spark, "node long, load long", [(node, 1) for node in chain]),
        to_undirected(make_df(spark, "src long, dst long, weight long", edges)),
        nodes_per_part=2**10,
    )
    partition_by_node = dict(partitions_df.select("node", "part").collect())
    assert [
        weight
        for src, dst, weight in edges
        if partition_by_node[src] != partition_by_node[dst]
    ] == [2]


def test_chain_partitions_are_contiguous_regardless_of_node_ids(spark):
    chain = random.Random(6).sample(range(9_000), 120)
    partitions_df = balanced_parts(
        make_df(spark, "node long, load long", [(node, 1) for node in chain]),
        to_undirected(
            make_df(
                spark,
                "src long, dst long, weight long",
                [(*pair, 1) for pair in pairwise(chain)],
            )
        ),
        nodes_per_part=24,
    )
    partition_by_node = dict(partitions_df.select("node", "part").collect())
    assert [
        len(list(segment)) for _, segment in groupby(chain, partition_by_node.get)
    ] == [24] * 5


def test_tracking_areas_on_a_grid_are_balanced_and_compact(spark):
    side = 16
    cell_ids = random.Random(3).sample(range(1, 9_000), side * side)
    grid = dict(zip(product(range(side), repeat=2), cell_ids, strict=True))
    edges = [
        (eci, grid[neighbor])
        for (x, y), eci in grid.items()
        for neighbor in ((x + 1, y), (x, y + 1))
        if neighbor in grid
    ]
    events = [{}, *make_events(None, "R9999@5")]
    for imsi, (src, dst) in enumerate(edges):
        events += make_events("a", f"R{src}@10 R{dst}@20", imsi=imsi)

    rows = networks.plan_tracking_areas(
        make_feed_df(spark, EVENTS, events), cells_per_area=65
    ).collect()
    assert sorted(row.eci for row in rows) == sorted([*cell_ids, 9_999])
    area_by_eci = {row.eci: row.area_no for row in rows}
    area_loads = Counter(area_by_eci[event["eci"]] for event in events if event)
    assert {(row.area_no, row.area_events) for row in rows} == set(area_loads.items())
    assert list(area_loads.values()) == pytest.approx(
        [area_loads.total() / 4] * 4, rel=0.1
    )

    cut_size = sum(area_by_eci[src] != area_by_eci[dst] for src, dst in edges)
    assert sum(row.border_moves for row in rows) == 2 * cut_size
    # Four quadrants would cut 2 * side edges; a random assignment would cut about 22 * side.
    assert cut_size <= 5 * side


@pytest.mark.parametrize(
    "report", [networks.calling_communities, networks.tracking_area_plan]
)
def test_network_reports_handle_empty_input(spark, empty_tables, report):
    assert report(spark, empty_tables).count() == 0
