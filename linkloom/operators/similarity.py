"""Find pairs of vertices with similar out-link sets.

Identical link sets are deduplicated first. Two distinct sets can only be similar if they share
several of their least frequent targets (prefix filtering; Xiao et al., 2008). Pairs of those
targets serve as blocking keys (Wang et al., 2016), so even high in-degree targets generate few
candidates. Each candidate pair is then verified by computing its exact overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.operators.graph import simplify_edges
from linkloom.plans.ordering import number_rows_within_group
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import block_join, lookup

# Targets are hashed into classes, roughly one class per this many targets of required overlap.
SHARED_PER_CLASS = 8


@keeps_only_result
def similar_link_sets(
    edges: DataFrame, threshold: float = 0.8, min_links: int = 5
) -> DataFrame:
    """Return similar pairs as `low_id`, `high_id`, `shared` target count and Jaccard `similarity`.

    Duplicate links and self-loops are ignored. The result is exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, not {threshold}"
        )
    links = save(simplify_edges(edges))
    members = save(_group_equal_sets(links, min_links))
    distinct_sets = members.filter("src = set_id").select("set_id", "size", "copies")
    set_items = save(
        lookup(links.toDF("set_id", "dst"), distinct_sets.drop("copies"), "set_id")
    )
    similar_pairs = _verify_candidates(
        _generate_candidate_pairs(set_items, threshold), set_items, threshold
    )
    identical_pairs = distinct_sets.filter("copies > 1").selectExpr(
        "set_id", "set_id", "size", "1.0D"
    )
    return _expand_to_vertex_pairs(save(similar_pairs.union(identical_pairs)), members)


def _group_equal_sets(links: DataFrame, min_links: int) -> DataFrame:
    """Group vertices by link set: `src`, set `size`, `copies` and the smallest id as `set_id`."""
    set_stats = links.groupBy("src").agg(
        F.count("*").alias("size"), _fingerprint().alias("print")
    )
    fingerprints = save(set_stats.filter(col("size") >= min_links))
    representatives = fingerprints.groupBy("size", "print").agg(
        F.min("src").alias("set_id")
    )
    assignments = save(lookup(fingerprints, representatives, ["size", "print"]))
    # Fingerprint collisions can be forced, so verify each vertex's targets against its assigned set.
    links_to_verify = lookup(
        links, assignments.filter("src != set_id").select("src", "set_id"), "src"
    )
    unmatched = lookup(
        links_to_verify, links.toDF("set_id", "dst"), ["set_id", "dst"], "left_anti"
    )
    verified = assignments.join(
        unmatched.selectExpr("src", "src AS own_id").distinct(), "src", "left"
    )
    members = save(
        verified.select("src", coalesce("own_id", "set_id").alias("set_id"), "size")
    )
    return lookup(
        members, members.groupBy("set_id").agg(F.count("*").alias("copies")), "set_id"
    )


def _fingerprint() -> Column:
    return bit_xor(xxhash64("dst"))


def _generate_candidate_pairs(set_items: DataFrame, threshold: float) -> DataFrame:
    """Return the (`small`, `large`) set pairs that could meet the threshold."""
    blocking_keys = save(_generate_blocking_keys(set_items, threshold))
    overlap_ratio = threshold / (1 + threshold)
    small_keys = blocking_keys.filter("own_tier").filter(
        _meets_threshold(col("rest"), 2 * overlap_ratio * col("size"))
    )
    matches = block_join(
        small_keys.drop("own_tier").toDF("key", "small", "small_size", "small_rest"),
        blocking_keys.drop("own_tier").toDF("key", "large", "large_size", "large_rest"),
        ["key"],
    )
    total_size = col("small_size") + col("large_size")
    return (
        matches.filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            _meets_threshold(
                least("small_rest", "large_rest", "small_size"),
                overlap_ratio * total_size,
            )
        )
        .select("small", "large", total_size.alias("sizes"))
        .distinct()
    )


def _generate_blocking_keys(set_items: DataFrame, threshold: float) -> DataFrame:
    """Generate a `key` for each pair of a set's least frequent targets in the same hash class.

    With c classes, two of the first c + 1 shared targets must be in the same class, and `rest` is
    the resulting upper bound on the overlap. The class count depends on the smaller set's size
    bucket (`tier`), so each set also emits keys for lower buckets that could contain a match.
    """
    frequencies = set_items.groupBy("dst").agg(F.count("*").alias("popularity"))
    with_frequency = save(lookup(set_items, frequencies, "dst"))
    ranked_targets = number_rows_within_group(
        with_frequency.withColumn("order", struct("popularity", "dst")),
        "set_id",
        "order",
        "place",
    )
    size, tier = col("size"), col("tier")
    tiers = sequence(_size_bucket(floor(threshold * size)), _size_bucket(size))
    num_classes = greatest(floor(threshold * 2**tier / SHARED_PER_CLASS), lit(1))
    # If a single shared target can meet the threshold, also pair each target with itself.
    num_pairs = col("number") + _meets_threshold(lit(1), threshold * size).cast("int")
    return (
        ranked_targets.filter("popularity > 1")
        .withColumn("tier", explode(tiers))
        .withColumn("rest", size - col("place") + num_classes)
        .filter(_meets_threshold(col("rest"), threshold * size))
        .groupBy("set_id", "size", "tier", pmod(xxhash64("dst"), num_classes))
        .agg(sort_array(collect_list(struct("place", "dst", "rest"))).alias("targets"))
        .selectExpr(
            "set_id", "size", "tier", "targets", "posexplode(targets) AS (number, last)"
        )
        .withColumn("first", explode(F.slice("targets.dst", 1, num_pairs)))
        .select(
            xxhash64("tier", "first", "last.dst").alias("key"),
            "set_id",
            "size",
            "last.rest",
            (tier == _size_bucket(size)).alias("own_tier"),
        )
    )


def _size_bucket(size: Column) -> Column:
    """Return floor(log2(size)), or 0 for a size of 0."""
    return length(F.bin(size)) - 1


def _verify_candidates(
    candidates: DataFrame, set_items: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by exact similarity, using joins to avoid collecting a set into one row."""
    targets = set_items.select("set_id", "dst")
    candidate_targets = save(
        lookup(targets.toDF("small", "dst"), save(candidates), "small")
    )
    return (
        lookup(
            candidate_targets,
            targets.toDF("large", "dst"),
            ["large", "dst"],
            "left_semi",
        )
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "small", "large", "shared", "shared / (sizes - shared) AS similarity"
        )
        .filter(col("similarity") >= threshold)
    )


def _expand_to_vertex_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into vertex pairs, all of which belong in the final result."""
    set_vertices = members.select("set_id", "src")
    left_expanded = save(lookup(set_vertices.toDF("small", "one"), set_pairs, "small"))
    return (
        block_join(left_expanded, set_vertices.toDF("large", "other"), ["large"])
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS low_id",
            "greatest(one, other) AS high_id",
            "shared",
            "similarity",
        )
    )


def _meets_threshold(count: Column, needed: Column) -> Column:
    """Check `count >= needed`, tolerating float error that puts `needed` just above an integer."""
    return count >= needed * (1 - 1e-12)
