"""Corpus mixing: allocate a token budget over a tree of target weights, then sample documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crosstally.llm.support import documents
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import broadcast_if_small

BUCKET_DOCS = 1024


@dataclass(frozen=True)
class Level:
    """A level of the mixing tree, with one node per value of ``column``, including null.

    If ``weights`` is set, it gives the relative weights of siblings, and unlisted values default to
    ``other``. Otherwise, a node's weight is its token count raised to ``power``: 1 preserves the
    natural proportions and 0 makes them uniform.
    """

    column: str
    weights: Mapping[str, float] | None = None
    other: float = 0.0
    power: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < inf for weight in (self.other, *(self.weights or {}).values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return a node's weight relative to its siblings."""
        if self.weights is None:
            return F.pow(tokens, self.power)
        cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.other)))


def mix(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    tokens: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    n_tokens: Column | None = None,
    bucket_docs: int = BUCKET_DOCS,
) -> DataFrame:
    """Sample ``tokens`` tokens or, if unset, a ``share`` of the corpus's tokens.

    :func:`allocate_token_budget` splits the budget among the leaves of the tree. Each leaf samples
    its documents for up to ``max_epochs`` epochs, reshuffled each epoch based on ``seed``, until it
    reaches its budget. ``n_tokens`` gives a row's token count and defaults to its word count.
    Running totals are computed in buckets of about ``bucket_docs`` documents to avoid sending a
    large leaf to a single task; the bucket size does not affect the result.

    Returns one row per sample: the document, its zero-based ``epoch``, ``n_tokens``, its
    ``token_offset`` in the leaf's stream and ``n_taken``. ``n_taken`` sums exactly to the budget
    and is less than ``n_tokens`` only for a leaf's last sample, whose text is not truncated.
    Existing columns with those names are overwritten and others preserved. Rows without tokens are
    never sampled. Duplicate rows and rows with a null id are sampled normally. Empty input returns
    no rows.
    """
    if not levels or max_epochs < 1 or min(share, tokens or 0) < 0:
        raise ValueError(
            "a mix needs a level, an epoch and a budget that is not negative"
        )
    token_count = (documents.word_count() if n_tokens is None else n_tokens).cast(
        "bigint"
    )
    path = array(*(col(level.column).cast("string") for level in levels)).alias("path")
    rows = docs.select(
        path,
        xxhash64(*documents.key()).alias("identity"),
        struct("*").alias("row"),
        explode(array(token_count)).alias("n_tokens"),
    ).filter("n_tokens > 0")

    bucket_keys = ["path", "epoch", "bucket"]
    offset = col("token_offset")
    with workspace(docs.sparkSession, "mixing") as keep:
        doc_sizes = keep(rows.drop("row"))
        n_buckets = ceil(count("*") / bucket_docs).alias("buckets")
        leaves = keep(
            doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("tokens"), n_buckets)
        )
        if tokens is None:
            tokens = round(share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
        budgets = allocate_token_budget(
            leaves, levels, tokens, max_epochs, keep
        ).filter("budget > 0")
        plan = broadcast_if_small(materialize(leaves.join(budgets, "path"), "budgets"))
        bucket_totals = (
            _explode_epochs(doc_sizes, plan, seed)
            .groupBy(*bucket_keys)
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        bucket_offsets = bucket_totals.select(
            *bucket_keys, _tokens_before(["path"], "epoch", "bucket").alias("start")
        )
        bucket_offsets = materialize(bucket_offsets, "buckets")

    sampled = (
        _explode_epochs(rows, plan, seed)
        .join(broadcast_if_small(bucket_offsets), bucket_keys)
        .filter("start < budget")
        .withColumn(
            "token_offset",
            col("start") + _tokens_before(bucket_keys, "rank", "n_tokens"),
        )
        .filter("token_offset < budget")
        .withColumn("n_taken", least("n_tokens", col("budget") - offset))
    )
    added_cols = ("epoch", "n_tokens", "token_offset", "n_taken")
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return sampled.select(*passthrough_cols, *added_cols)


def allocate_token_budget(
    leaves: DataFrame,
    levels: Sequence[Level],
    tokens: int,
    max_epochs: int,
    keep: Materializer,
) -> DataFrame:
    """Split ``tokens`` among ``leaves`` (``path``, ``tokens``), returning ``path`` and ``budget``.

    A node's capacity (``supply``) is ``max_epochs`` times the tokens in its subtree, excluding
    zero-weight branches. Any allocation above capacity is redistributed to the node's siblings by
    weight, and goes to the parent's siblings only once they are all at capacity. The total budget
    is capped at the capacity of the whole tree.

    All children of a node are processed in a single task, as one aggregated row each.
    """
    nodes = leaves.select(
        "path", "tokens", (col("tokens") * max_epochs).alias("supply")
    )
    level_dfs = []
    for depth, level in reversed(list(enumerate(levels))):
        weight = level.weight(col("path")[depth], col("tokens"))
        level_df = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        level_dfs.append(level_df := level_df.filter("weight > 0"))
        sums = (F.sum(name).alias(name) for name in ("tokens", "supply"))
        nodes = keep(level_df.groupBy(col("parent").alias("path")).agg(*sums))
    budgets = nodes.select("path", least("supply", lit(tokens)).alias("budget"))
    for level_df in reversed(level_dfs):
        budgets = _allocate_among_siblings(
            level_df.join(budgets.toDF("parent", "total"), "parent")
        )
    return budgets


def _allocate_among_siblings(siblings: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at capacity."""
    capacity = col("supply")
    weight = col("weight")
    total = col("total")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A node is capped if its share reaches its capacity once all preceding siblings are at theirs.
    remaining_budget = total - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    is_capped = col("is_short")

    # Round the running total rather than each share to keep the sum exact.
    uncapped_budget = total - F.sum(when(is_capped, capacity).otherwise(0)).over(
        full_window
    )
    uncapped_weight = when(is_capped, 0.0).otherwise(weight)
    running_total = F.round(
        uncapped_budget
        * try_divide(
            F.sum(uncapped_weight).over(running_window),
            F.sum(uncapped_weight).over(full_window),
        )
    )
    allocation = col("reached") - lag("reached", default=0).over(sibling_window)
    budget = when(is_capped, capacity).otherwise(least(allocation, capacity))
    return (
        siblings.withColumn(
            "is_short", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn("reached", running_total.cast("bigint"))
        .select("path", budget.alias("budget"))
    )


def _explode_epochs(df: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Repeat each row for every epoch its leaf needs, with a per-epoch ``rank`` and ``bucket``."""
    last_epoch = expr("(budget - 1) div tokens").cast("int")
    normalized_rank = shiftright("rank", 32) / 2**32 + 0.5
    return (
        df.join(plan, "path")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("rank", xxhash64(lit(seed), "epoch", "identity"))
        .withColumn("bucket", floor(normalized_rank * col("buckets")))
    )


def _tokens_before(partition_cols: Sequence[str], *order_cols: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(running_window) - col("n_tokens")
