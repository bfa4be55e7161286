"""Host reputation scores computed from the link graph.

Trust propagates along links (TrustRank; Gyöngyi et al., 2004), since good sites rarely link to bad
ones. Distrust propagates in reverse (Anti-TrustRank; Krishnan and Raj, 2006), since a site controls
its outbound links but not its inbound links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from crosstally.models.iteration import iterate
from crosstally.support.scratch import materialize, workspace
from crosstally.support.sizing import broadcast_if_small, for_skewed_join

_RANK_COLUMNS = ("trust", "distrust")


def propagate_trust(
    links: DataFrame, seeds: DataFrame, *, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` as two personalised PageRanks.

    ``links`` has ``source`` and ``target`` hosts. Links are deduplicated; self-loops and links with
    a null endpoint are ignored. ``seeds`` has the same three columns as the result and gives each
    host's restart mass, with duplicates summed and nulls treated as zero. Mass is not normalised,
    so thresholds are independent of the number of seeds, and mass reaching a dangling node is not
    redistributed. A host with no links scores ``1 - damping`` times its seed mass.
    """
    if not 0 <= damping < 1 or steps < 1:
        raise ValueError("damping must be from 0 to below 1, and steps positive")
    rank_sums = [
        F.sum(zeroifnull(name).cast("double")).alias(name) for name in _RANK_COLUMNS
    ]
    with workspace(links.sparkSession, "link-graph") as keep:
        edges = keep(
            links.filter("source != target").select("source", "target").distinct()
        )
        forward = _normalize_edge_weights(edges.toDF("host", "receiver"), "trust")
        backward = _normalize_edge_weights(edges.toDF("receiver", "host"), "distrust")
        weighted_edges = keep(forward.unionByName(backward, allowMissingColumns=True))
        hosts = seeds.select("host", *_RANK_COLUMNS).unionByName(
            weighted_edges.select("host"), True
        )
        seed_mass = keep(
            hosts.filter("host IS NOT NULL").groupBy("host").agg(*rank_sums)
        )
        restart_mass = seed_mass.withColumns(
            {name: (1 - damping) * col(name) for name in _RANK_COLUMNS}
        )

        def update_ranks(ranks: DataFrame) -> DataFrame:
            contribution_exprs = (
                damping * col(name) * col(f"{name}_share") for name in _RANK_COLUMNS
            )
            contributions = weighted_edges.join(ranks, "host").select(
                "receiver", *contribution_exprs
            )
            return restart_mass.union(contributions).groupBy("host").agg(*rank_sums)

        return iterate(restart_mass, update_ranks, steps)


def find_blamed_hosts(
    links: DataFrame,
    seeds: DataFrame,
    ranks: DataFrame,
    threshold: float,
    *,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Return each ``host`` whose ``blame`` exceeds its trust by more than ``threshold``.

    Blame is seeded and damped like distrust, but not divided by degree: a host gets the damped
    maximum over its link targets, regardless of how many other hosts link to them. Only seeds and
    blamed hosts propagate blame, so it does not pass through a trusted host. ``ranks`` is the
    result of :func:`propagate_trust`.
    """
    with workspace(links.sparkSession, "link-blame") as keep:
        edges = links.filter("source != target").select(
            col("source").alias("host"), "target"
        )
        frontier = seeds.filter("distrust > 0").select(
            "host", (1 - damping) * col("distrust")
        )
        blamed_hosts = frontier.toDF("host", "blame").limit(0)
        for _ in range(steps):
            frontier = keep(
                edges.join(
                    broadcast_if_small(frontier.toDF("target", "blame")), "target"
                )
                .groupBy("host")
                .agg((damping * F.max("blame")).alias("blame"))
                .join(ranks, "host")
                .filter(col("blame") - col("trust") > threshold)
                .join(blamed_hosts.toDF("host", "earlier"), "host", "left")
                .filter("earlier IS NULL OR blame > earlier")
                .select("host", "blame")
            )
            if frontier.isEmpty():
                break
            blamed_hosts = keep(
                blamed_hosts.join(frontier, "host", "anti").union(frontier)
            )
        return materialize(blamed_hosts, "blamed-hosts")


def _normalize_edge_weights(edges: DataFrame, rank_col: str) -> DataFrame:
    """Weight each edge by the inverse of its host's out-degree."""
    weights = edges.groupBy("host").agg((1 / count("*")).alias(f"{rank_col}_share"))
    return edges.join(for_skewed_join(weights), "host")
