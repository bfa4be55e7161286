"""Iteratively update a DataFrame of model parameters, with periodic checkpointing."""

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crosstally.support.scratch import materialize, workspace
from crosstally.support.sizing import fits_broadcast, for_skewed_join

_STEPS_PER_CHECKPOINT = 5


def iterate(
    initial: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Repeatedly apply ``step``, which joins the parameters to the data and returns updated ones.

    Small parameter tables are broadcast; larger ones use a shuffle join. ``step`` must not add
    rows, so that the last measured size stays valid until the next checkpoint. Parameters are
    checkpointed to shared storage every few steps to truncate the lineage and limit recomputation
    after an executor is lost.
    """
    with workspace(initial.sparkSession, "iteration") as checkpoint:
        parameters = initial
        for steps in batched(range(iterations), _STEPS_PER_CHECKPOINT):
            parameters = checkpoint(parameters)
            join_hint = broadcast if fits_broadcast(parameters) else for_skewed_join
            for _ in steps:
                parameters = step(join_hint(parameters))
        return materialize(parameters, "parameters")
