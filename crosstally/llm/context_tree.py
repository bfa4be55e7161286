"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions, most significant bit first. Each decision has its own
tree, whose nodes are contexts of the last 0 to ``depth`` bytes. A node averages its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. The root
is thus a mixture of all prunings, and long contexts get weight only where they improve prediction.

These probabilities depend only on counts, not on the order of the training bytes, so Spark can
compute them by aggregation. A *gram* is a byte n-gram packed into an integer: the predicted byte is
in the low eight bits, with its context above it and the most recent byte highest. Sorting grams
therefore keeps each subtree contiguous.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from crosstally.llm.support.batches import map_groups
from crosstally.llm.support.words import text_bytes

# Subtrees below this depth are weighted in Spark tasks. At most 257 x 255 nodes lie above it.
_SPLIT_DEPTH = 2

# A subtree has up to 256 ** (depth - 1) grams and must fit in a single task's memory.
MAX_DEPTH = 4

# This byte never occurs in UTF-8. It terminates a text and pads the context before the first byte.
END = b"\xff"


def grams_of(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of grams, one per byte and terminator of each ASCII-lowercased text."""
    data, offsets = text_bytes(pc.ascii_lower(texts), END * depth)
    padded = np.concatenate([np.frombuffer(END * depth, np.uint8), data])
    packed = np.zeros((len(data), 8), np.uint8)
    packed[:, 0] = data
    for context_index in range(depth):
        packed[:, 1 + context_index] = padded[context_index : context_index + len(data)]
    padding_indices = (offsets[1:, None] - np.arange(1, depth)).ravel()
    grams = np.delete(packed.view("<i8").ravel(), padding_indices)
    return grams, offsets - (depth - 1) * np.arange(len(offsets))


def log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each gram's ``score``: the log10 probability of its byte given its context.

    ``counts`` is a materialized table of grams (``key``) with their total counts (``seen``) and
    training counts (``marked``).
    """
    if not _SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {_SPLIT_DEPTH} to {MAX_DEPTH}")
    subtrees = counts.withColumn(
        "subtree", shiftright("key", 8 * (depth + 1 - _SPLIT_DEPTH))
    )
    sum_columns = ("zeros", "ones", "log_children")
    schema = ", ".join(["node bigint", *(f"{name} double" for name in sum_columns)])
    top_totals = (
        map_groups(subtrees, "subtree", partial(_subtree_totals, depth=depth), schema)
        .groupBy("node")
        .agg(*map(F.sum, sum_columns))
        .toArrow()
    )
    first_level = _Level.of(*(column.to_numpy() for column in top_totals.columns))
    predict = partial(_predict, depth=depth, top=[first_level, first_level.parents()])
    return map_groups(
        subtrees, "subtree", predict, "key bigint, seen bigint, score double"
    )


@dataclass(frozen=True)
class _Level:
    """Sorted nodes at one tree depth. A node key packs the context, a 1 bit and the bit prefix."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_probs: np.ndarray | None = None,
    ) -> "_Level":
        """Build a level by summing child statistics per node. Leaves omit ``child_log_probs``."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        log_kt = _log_kt_estimate(zeros, ones)
        log_children = (
            log_kt if child_log_probs is None else np.bincount(inverse, child_log_probs)
        )
        log_sum = np.logaddexp(log_kt, log_children)
        own_weight = np.exp(log_kt - log_sum)
        return cls(nodes, zeros, ones, log_children, log_sum - math.log(2), own_weight)

    def parents(self) -> "_Level":
        return _Level.of(_parent(self.nodes), self.zeros, self.ones, self.log_weighted)

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with ``child_prob``."""
        indices = np.searchsorted(self.nodes, nodes)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_weight[indices]
        kt_prob = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return (
            kt_prob
            if child_prob is None
            else weight * kt_prob + (1 - weight) * child_prob
        )


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these bit counts."""
    arguments, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gammas = np.array([math.lgamma(argument) for argument in arguments.tolist()])[
        inverse
    ]
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - math.log(math.pi)


def _parent(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest byte of its context."""
    return (nodes >> 16 << 8) | (nodes & 0xFF)


def _decision(
    batch: pa.RecordBatch, position: int, depth: int
) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """Return each gram's leaf and bit at ``position``, and the levels up to the split depth."""
    grams = batch["key"].to_numpy()
    counts = batch["marked"].to_numpy()
    leaves = (grams >> 8 << 8) | (((grams & 0xFF) | 0x100) >> (8 - position))
    bits = (grams >> (7 - position)) & 1
    levels = [_Level.of(leaves, counts * (1 - bits), counts * bits)]
    for _ in range(depth - _SPLIT_DEPTH):
        levels.append(levels[-1].parents())
    return leaves, bits, levels


def _subtree_totals(batch: pa.RecordBatch, _: np.ndarray, depth: int) -> dict:
    parent_levels = [
        _decision(batch, position, depth)[2][-1].parents() for position in range(8)
    ]
    return {
        "node": np.concatenate([level.nodes for level in parent_levels]),
        "zeros": np.concatenate([level.zeros for level in parent_levels]),
        "ones": np.concatenate([level.ones for level in parent_levels]),
        "log_children": np.concatenate([level.log_children for level in parent_levels]),
    }


def _predict(
    batch: pa.RecordBatch, _: np.ndarray, depth: int, top: list[_Level]
) -> dict:
    score = np.zeros(len(batch))
    for position in range(8):
        nodes, bits, levels = _decision(batch, position, depth)
        probability = None
        for level in (*levels, *top):
            probability = level.mix(nodes, bits, probability)
            nodes = _parent(nodes)
        score += np.log10(probability)
    return {"key": batch["key"], "seen": batch["seen"], "score": score}
