"""Approximate k-hop neighbourhood sizes for graphs where hubs make exact neighbourhoods too large."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg, hll_union_agg

from coterie.operators.graph import Graph
from coterie.operators.tallies import union_all
from coterie.scratch import materialize

# 512 registers give a relative error of about 5% and use half a kilobyte per vertex.
REACH_SKETCH_BITS = 9


def estimate_hop_reach(graph: Graph, max_hops: int) -> DataFrame:
    """Estimate each vertex's neighbourhood size, including itself, for 1 to ``max_hops`` hops.

    Returns ``(id, hops, reach)``. A vertex's k-hop neighbourhood is the union of its neighbours'
    (k - 1)-hop neighbourhoods. Each is stored as a HyperLogLog sketch (Boldi, Rosa and Vigna, 2011),
    so the cost of a hub is linear in its degree.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    one_hop_members = graph.arcs.selectExpr(
        "id", "explode(array(xxhash64(id), xxhash64(neighbour))) AS member"
    )
    sketch_agg = hll_sketch_agg("member", REACH_SKETCH_BITS).alias("ball")
    sketches = [materialize(one_hop_members.groupBy("id").agg(sketch_agg))]
    while len(sketches) < max_hops:
        next_sketches = (
            graph.messages(sketches[-1])
            .groupBy("id")
            .agg(hll_union_agg("ball").alias("ball"))
        )
        sketches.append(materialize(next_sketches))
    # Union each sketch with itself to make its estimate independent of update order.
    size_expr = "hll_sketch_estimate(hll_union(ball, ball)) AS size"
    sizes = union_all(
        df.selectExpr("id", f"{hops} AS hops", size_expr)
        for hops, df in enumerate(sketches, 1)
    )
    return sizes.selectExpr(
        "id", "hops", "max(size) OVER (PARTITION BY id ORDER BY hops) AS reach"
    )
