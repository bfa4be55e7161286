"""Parameters and metadata that identify a run of the daily job."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from crosstally.schemas import ALL_SOURCES

_metadata_field = partial(field, kw_only=True, compare=False)


@dataclass(frozen=True)
class Run:
    """An execution date and source to process, tagged with a run ID.

    Each new run ID alerts again, even if the result is unchanged. A retry reuses its run ID, so
    its alert is recognised as a possible duplicate.
    """

    execution_date: date
    source: str = ALL_SOURCES
    run_id: int = _metadata_field(default_factory=time_ns)
    started_at: datetime = _metadata_field(default_factory=partial(datetime.now, UTC))


def get_run_source(runs: Sequence[Run]) -> Column:
    """Return a column with the source requested for each row's ``execution_date``."""
    execution_date = col("execution_date")
    single_source_runs = (run for run in runs if run.source != ALL_SOURCES)
    source_cases = (
        when(execution_date == run.execution_date, run.source)
        for run in single_source_runs
    )
    return coalesce(*source_cases, lit(ALL_SOURCES))
