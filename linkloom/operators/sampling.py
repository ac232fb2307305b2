"""Sample a representative subgraph for cheap trial runs.

Uniform vertex sampling retains very few edges, so vertices are weighted by a power of their degree.
No single exponent suits every graph, so several are evaluated together, and the sample that best
preserves the density and both degree distributions is selected. All random values are hashes of
ids, so the sample is deterministic and independent of edge order.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    posexplode,
)

from linkloom.operators.graph import degrees, explode_endpoints
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup_endpoints

WEIGHT_EXPONENTS = (0, 0.5, 0.75, 1, 1.25, 1.5, 2)
# Arrival times are quantized to this many steps per factor of e to bound their histogram size.
SAMPLING_STEPS = 512


@keeps_only_result
def sample_edges(
    edges: DataFrame,
    share: float = 0.1,
    seed: int = 0,
    density_factor: float = 1.4,
    out_gap: float = 0.15,
    in_gap: float = 0.3,
) -> DataFrame:
    """Sample an induced subgraph whose edges cover about the fraction `share` of the vertices.

    Parallel edges are kept. Three parameters set the deviations from the full graph that are
    penalized equally: `density_factor` is a ratio of edges per vertex, and `out_gap` and `in_gap`
    are Kolmogorov-Smirnov (KS) distances between the degree distributions.
    """
    if not 0 < share <= 1 or density_factor <= 1 or min(out_gap, in_gap) <= 0:
        raise ValueError(
            "share must lie in (0, 1], density_factor above 1 and the gaps above 0"
        )
    full_degrees = save(degrees(edges))
    uniform = f"(shiftrightunsigned(xxhash64(id, {seed}), 12) + 0.5D) / {2**52}"
    random_keys = full_degrees.selectExpr(
        "id", f"ln(-ln({uniform})) AS lot", "ln(out_degree + in_degree) mass"
    )
    keyed_edges = lookup_endpoints(edges.select("src", "dst"), save(random_keys))
    # An edge enters a sample at the later of its endpoints' arrival times.
    arrival_times = [
        greatest(_log_arrival_time("src", exponent), _log_arrival_time("dst", exponent))
        for exponent in WEIGHT_EXPONENTS
    ]
    edge_arrivals = save(
        keyed_edges.select("src", "dst", array(arrival_times).alias("turns"))
    )
    cutoffs = lit(
        _find_arrival_cutoffs(edge_arrivals, math.ceil(share * full_degrees.count()))
    )
    by_trial = edge_arrivals.select(
        "src", "dst", posexplode("turns").alias("trial", "turn")
    )
    samples = save(by_trial.filter(col("turn") <= cutoffs[col("trial")]).drop("turn"))
    deviation = greatest(
        F.abs(log("density")) / math.log(density_factor),
        col("out_gap") / out_gap,
        col("in_gap") / in_gap,
    )
    best = _evaluate_samples(samples, full_degrees).orderBy(deviation, "trial").first()
    return samples.filter(col("trial") == (best.trial if best else 0)).drop("trial")


def _log_arrival_time(endpoint: str, exponent: float) -> Column:
    """Return the quantized log of an endpoint's exponential arrival time (rate = its weight)."""
    return expr(
        f"int(floor({SAMPLING_STEPS} * ({endpoint}_lot - {exponent}D * {endpoint}_mass)))"
    )


def _find_arrival_cutoffs(edge_arrivals: DataFrame, target_count: int) -> list[int]:
    """For each exponent, find the earliest time the sampled edges cover `target_count` vertices."""
    first_arrivals = array(
        *(F.min(col("turns")[trial]) for trial in range(len(WEIGHT_EXPONENTS)))
    )
    vertex_arrivals = (
        explode_endpoints(edge_arrivals)
        .groupBy("id")
        .agg(first_arrivals.alias("turns"))
    )
    by_trial = vertex_arrivals.select(posexplode("turns").alias("trial", "turn"))
    counts = by_trial.groupBy("trial", "turn").count()
    running_count = F.sum("count").over(Window.partitionBy("trial").orderBy("turn"))
    candidates = counts.withColumn("so_far", running_count).filter(
        col("so_far") >= target_count
    )
    cutoffs = dict(candidates.groupBy("trial").min("turn").collect())
    return [cutoffs.get(trial, 0) for trial in range(len(WEIGHT_EXPONENTS))]


def _evaluate_samples(samples: DataFrame, full_degrees: DataFrame) -> DataFrame:
    """Compare each `trial` to the full graph: `density` ratio, KS distances `out_gap`, `in_gap`."""
    outgoing = col("outgoing")
    sample_degrees = (
        explode_endpoints(samples)
        .groupBy("trial", "id")
        .agg(count_if(outgoing), count_if(~outgoing))
    )
    combined = sample_degrees.toDF("trial", *full_degrees.columns).unionByName(
        full_degrees, allowMissingColumns=True
    )
    histograms = (
        combined.selectExpr(
            "trial", "stack(2, true, out_degree, false, in_degree) (outgoing, degree)"
        )
        .groupBy("trial", "outgoing", "degree")
        .count()
        .selectExpr(
            f"explode(if(trial IS NULL, sequence(0, {len(WEIGHT_EXPONENTS) - 1}), array(trial))) AS trial",
            "outgoing",
            "degree",
            "if(trial IS NULL, 0, count) AS sampled",
            "if(trial IS NULL, count, 0) AS overall",
        )
    )
    # A graph with m edges has at most about sqrt(2m) distinct degrees, which bounds the window size.
    window = Window.partitionBy("trial", "outgoing")
    sample_cdf, full_cdf = (
        F.sum(count_col).over(window.orderBy("degree")) / F.sum(count_col).over(window)
        for count_col in ("sampled", "overall")
    )
    density_ratio = (
        "sum(degree * sampled) / sum(sampled) / sum(degree * overall) * sum(overall)"
    )
    return (
        histograms.withColumn("gap", F.abs(sample_cdf - full_cdf))
        .groupBy("trial")
        .agg(
            expr(f"{density_ratio} AS density"),
            expr("max(gap) FILTER (WHERE outgoing) AS out_gap"),
            expr("max(gap) FILTER (WHERE NOT outgoing) AS in_gap"),
        )
    )
