"""Convert reply trees into training conversations using only built-in DataFrame functions.

Paths are found by pointer doubling: each self-join doubles the distance of every message's ancestor
pointer, so a thread of n messages takes about log2(n) joins. The joins carry ids, not texts, and a
tree drops out once it is resolved. Texts are shuffled once, by conversation. Large trees are first
pruned to their selected paths, so that no task has to hold one in full.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    lag,
    length,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
)

from crosstally.llm import chat_template
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import broadcast_if_small, for_skewed_join

TREE_ROWS = 1024

_LAST_TURN = 2**63 - 1


def format_reply_trees(
    messages: DataFrame, *, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. See :func:`best_paths` and :func:`format_paths` for details.
    """
    return format_paths(best_paths(messages, branches), messages, loss_role)


def format_logs(turns: DataFrame, *, loss_role: str = "assistant") -> DataFrame:
    """Format conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn replies to the previous one, forming a tree with a single branch. Null turns sort
    last. Rows with the same turn number are all kept, as described in :func:`format_paths`.
    """
    message_id = coalesce(col("turn").cast("bigint"), lit(_LAST_TURN)).alias(
        "message_id"
    )
    messages = turns.select("conv_id", message_id, "role", "text")
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    edges = messages.select("conv_id", "message_id").distinct()
    edges = edges.withColumns({"parent_id": previous_id, "score": lit(0.0)})
    return format_paths(best_paths(edges, 1), messages, loss_role)


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return ``conv_id``, ``message_id`` and ``position`` for messages on each selected ``branch``.

    Branches are ranked from 1 by ``branch_score``, the mean score along the path, where null and
    NaN count as 0. Ties are broken by longer path, then smaller leaf id. A message whose parent is
    null or missing is a root; messages in or below a cycle are excluded. Rows with the same message
    id are merged, using the minimum parent id and maximum score. Null ids are treated as valid ids.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    parent = struct(col("node.conv_id"), F.min("parent_id").alias("message_id"))
    nodes = messages.select(_node_key(), "parent_id", "score").groupBy("node")
    nodes = nodes.agg(
        when(count("parent_id") > 0, parent).alias("above"),
        lit(1).cast("bigint").alias("length"),
        F.max(score).alias("total"),
        lit(True).alias("is_new"),
    )
    with workspace(messages.sparkSession, "reply-trees") as materializer:
        ancestor_tables = _build_ancestor_tables(materializer(nodes), materializer)
        parents = for_skewed_join(
            ancestor_tables[0].select(col("above").alias("node")).distinct()
        )
        resolved = reduce(DataFrame.union, ancestor_tables).filter(
            "above IS NULL AND is_new"
        )
        # An anti join would be pushed down into each union input and rescan all parents for each.
        flagged = resolved.join(
            parents.withColumn("has_reply", lit(True)), "node", "left"
        )
        leaves = flagged.filter("has_reply IS NULL")
        mean_score = col("total") / col("length")
        rank_window = Window.partitionBy("node.conv_id").orderBy(
            mean_score.desc(), desc("length"), "node"
        )
        paths = leaves.select(
            row_number().over(rank_window).alias("branch"),
            mean_score.alias("branch_score"),
            "node",
            col("length").alias("position"),
        ).filter(col("branch") <= branches)
        for level, ancestor_table in reversed(list(enumerate(ancestor_tables[:-1]))):
            paths = _with_ancestors(paths, ancestor_table, 2**level)
        return materialize(
            paths.select("node.*", "position", "branch", "branch_score"), "paths"
        )


def format_paths(
    paths: DataFrame, messages: DataFrame, loss_role: str, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """Return ``conv_id``, ``branch``, ``branch_score``, ``text`` and ``loss_spans`` for each path.

    The spans hold the zero-based ``start`` and ``stop`` code point offsets of each ``loss_role``
    text. Null roles and texts become empty strings. Every row of a message becomes a turn,
    including duplicates, ordered by role and text. Empty input returns no rows. Trees with more
    than ``tree_rows`` rows are pruned first, which never changes the result.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    texts = messages.select(
        "conv_id", "message_id", role.alias("role"), text.alias("text")
    )
    turns = _attach_path_positions(_prune_large_trees(texts, paths, tree_rows), paths)
    path_keys = ["conv_id", "branch", "branch_score"]
    path_window = Window.partitionBy(*path_keys).orderBy("position", "role", "text")
    prefix = chat_template.turn_prefix(col("role"))
    suffix = chat_template.turn_suffix()
    turn = concat(prefix, chat_template.escape(col("text")), suffix)
    end = F.sum("size").over(
        path_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct(
        (col("end") - col("size") + length(prefix)).alias("start"),
        (col("end") - length(suffix)).alias("stop"),
    )
    sorted_turns = sort_array(collect_list(struct("end", turn.alias("turn"))))
    spans = sort_array(collect_list(when(col("role") == loss_role, span)))
    return (
        turns.withColumn("size", length(turn))
        .withColumn("end", end)
        .groupBy(*path_keys)
        .agg(
            array_join(sorted_turns["turn"], "").alias("text"),
            spans.alias("loss_spans"),
        )
    )


def _node_key() -> Column:
    """Build a message's join key. Wrapping the ids in a struct makes joins null-safe."""
    return struct("conv_id", "message_id").alias("node")


def _prune_large_trees(texts: DataFrame, paths: DataFrame, tree_rows: int) -> DataFrame:
    """Drop messages in large trees that are not on a selected path."""
    keyed = texts.select("*", _node_key(), struct("conv_id").alias("tree"))
    tree_sizes = keyed.groupBy("tree").count()
    large_trees = materialize(
        tree_sizes.filter(col("count") > tree_rows), "large-trees"
    )
    if large_trees.isEmpty():
        return texts
    large_trees = broadcast_if_small(large_trees)
    selected = keyed.join(large_trees, "tree", "semi").join(
        paths.select(_node_key()), "node", "semi"
    )
    return (
        keyed.join(large_trees, "tree", "anti")
        .unionByName(selected)
        .select(*texts.columns)
    )


def _attach_path_positions(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Return one row per text and path position, partitioned by conversation.

    A join would shuffle the texts by message, and grouping by path would need a second shuffle.
    """
    position = struct("branch", "branch_score", "position").alias("place")
    positions = collect_list("place").over(Window.partitionBy("conv_id", "message_id"))
    return (
        texts.unionByName(
            paths.select("conv_id", "message_id", position), allowMissingColumns=True
        )
        .repartition("conv_id")
        .withColumn("places", positions)
        .filter("place IS NULL")
        .select("conv_id", "role", "text", inline("places"))
    )


def _build_ancestor_tables(
    nodes: DataFrame, materializer: Materializer
) -> list[DataFrame]:
    """Build tables where table k has each node's 2**k-th ancestor, path length and total score.

    The ancestor is null once a node has reached its root. Such a node is carried forward, with
    ``is_new`` false, only if a descendant joined to it: with no descendant at this distance, there
    is none at twice the distance. One deep thread therefore adds no joins for the shallow ones.
    """
    extended_node = expr("""
        struct(node, further AS above, length + zeroifnull(more_length) AS length,
               total + zeroifnull(more_total) AS total, true AS is_new)""")
    ancestor_node = expr("""
        struct(above AS node, further AS above, more_length AS length,
               more_total AS total, false AS is_new)""")
    tables, n_unresolved = [nodes], None
    # Each doubling resolves at least one remaining acyclic path. Cycles never resolve.
    while (
        n_unresolved
        != (n_unresolved := tables[-1].filter("above IS NOT NULL").count())
        > 0
    ):
        ancestors = nodes.drop("is_new").toDF(
            "above", "further", "more_length", "more_total"
        )
        table = (
            tables[-1]
            .filter("above IS NOT NULL")
            .join(ancestors, "above", "left")
            .select(inline(array(extended_node, ancestor_node)))
        )
        tables.append(
            materializer(table.filter("is_new OR above IS NULL AND length IS NOT NULL"))
        )
        nodes = tables[-1].distinct()
    return tables


def _with_ancestors(
    paths: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for the ancestor ``distance`` levels above each node on a path."""
    current = struct("node", "position")
    ancestor = struct(
        col("above").alias("node"), (col("position") - distance).alias("position")
    )
    return (
        paths.join(
            ancestor_table.select("node", "above").filter("above IS NOT NULL"),
            "node",
            "left",
        )
        .select("branch", "branch_score", inline(array(current, ancestor)))
        .filter("position > 0")
    )
