"""Test graph sharding and sampling against statistics recomputed from the edges."""

from collections import Counter

import numpy as np
import pytest

from linkloom.jobs import tables
from linkloom.operators.sampling import sample_edges
from linkloom.operators.shards import assign_shards
from linkloom.sources.tables import read_table
from tests import brute_force
from tests.support import to_multiset, collect_by_id, read_crawl_pairs, make_edges_df


def validate_and_count_cut_edges(assignment, pairs, num_shards):
    shard_by_id = collect_by_id(assignment, "shard")
    out_degree = Counter(src for src, _ in pairs)
    cut_counts = Counter(
        src for src, dst in pairs if shard_by_id[src] != shard_by_id[dst]
    )
    loads = {vertex: 1 + out_degree[vertex] for vertex in brute_force.endpoints(pairs)}
    assert to_multiset(assignment) == Counter(
        (v, shard_by_id[v], load, cut_counts[v]) for v, load in loads.items()
    )
    shard_loads = Counter(
        shard_by_id[vertex] for vertex, load in loads.items() for _ in range(load)
    )
    mean_load = shard_loads.total() / num_shards
    max_vertex_load = max(loads.values(), default=0)
    assert shard_loads.keys() <= set(range(num_shards))
    assert all(
        total <= max(1.1 * mean_load, mean_load + max_vertex_load)
        for total in shard_loads.values()
    )
    return cut_counts.total()


def test_shards_are_balanced_limit_cut_edges_and_are_independently_readable(
    spark, data_dir, tmp_path
):
    version = tables.partition_graph(
        read_table(spark, data_dir, "link_edges"), str(tmp_path)
    )
    pairs = read_crawl_pairs(data_dir)
    shard_by_id = collect_by_id(version.read("assignment"), "shard")
    assert validate_and_count_cut_edges(
        version.read("assignment"), pairs, 16
    ) <= 0.6 * len(pairs)
    assert to_multiset(version.read("edges")) == Counter(
        (*pair, shard_by_id[pair[0]]) for pair in pairs
    )
    shard_edges = spark.read.parquet(version.folder("edges/shard=3"))
    assert to_multiset(shard_edges) == Counter(
        pair for pair in pairs if shard_by_id[pair[0]] == 3
    )


@pytest.mark.parametrize(
    "pairs",
    [[], [("a", "a")], [(n, 0) for n in range(300)], [(0, n % 90) for n in range(400)]],
    ids=["empty", "self-link", "in-star", "out-star"],
)
def test_shard_load_is_bounded_for_degenerate_and_skewed_graphs(
    spark, as_if_large, pairs
):
    validate_and_count_cut_edges(
        assign_shards(make_edges_df(spark, pairs), shards=4), pairs, 4
    )


def compute_degree_cdf(pairs, endpoint_index):
    """Return the fraction of vertices with degree at most k, for each k."""
    degrees = Counter(pair[endpoint_index] for pair in pairs)
    ids = brute_force.endpoints(pairs)
    return np.bincount([degrees[v] for v in ids], minlength=100_000).cumsum() / len(ids)


def test_sample_is_representative_induced_subgraph_independent_of_row_order(
    spark, data_dir, tmp_path
):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.01")
    version = tables.sample_graph(
        read_table(spark, larger_data_dir, "link_edges"), str(tmp_path)
    )
    pairs = read_crawl_pairs(larger_data_dir)
    sample = list(to_multiset(version.read("edges")).elements())
    sampled_ids = set(brute_force.endpoints(sample))
    assert Counter(sample) == Counter(
        pair for pair in pairs if sampled_ids.issuperset(pair)
    )
    fraction = len(sampled_ids) / len(brute_force.endpoints(pairs))
    assert (
        0.1 <= fraction <= 0.102 and 0.7 <= len(sample) / len(pairs) / fraction <= 1.4
    )
    for endpoint_index, tolerance in enumerate([0.15, 0.3]):
        assert (
            np.abs(
                compute_degree_cdf(sample, endpoint_index)
                - compute_degree_cdf(pairs, endpoint_index)
            ).max()
            <= tolerance
        )
    assert to_multiset(
        sample_edges(make_edges_df(spark, pairs[::-1]).repartition(3))
    ) == Counter(sample)


@pytest.mark.parametrize("pairs", [[], [("a", "a"), ("a", "b"), ("a", "b")]])
def test_full_sample_returns_all_edges(spark, pairs):
    assert to_multiset(sample_edges(make_edges_df(spark, pairs), share=1)) == Counter(
        pairs
    )
