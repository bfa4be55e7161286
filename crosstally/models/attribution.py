"""Predict a report's source system from its id prefix, timestamp format and amount.

The model counts sources per feature combination and backs off to fewer features when a
combination is rare or unseen. Fitting takes one aggregation, regardless of the number of systems.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    log2,
    min_by,
    regexp_extract,
    struct,
    substring,
    translate,
)

from crosstally.functions.fields import empty_as_null, normal_source, to_amount
from crosstally.functions.numbers import finite_or_null
from crosstally.schemas import REPORT_FIELDS
from crosstally.support.scratch import materialize
from crosstally.support.sizing import broadcast_if_small

# (features to match, minimum training rows), ordered from most to least specific.
_BACKOFF_LEVELS = (
    (("time_shape", "id_prefix", "time_zone", "magnitude"), 100),
    (("time_shape", "id_prefix"), 1),
    (("time_shape",), 1),
    (("id_prefix",), 1),
)


def labelled_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate raw reports and set ``actual_source`` to their normalized source, if any."""
    return (
        reports.select("execution_date", *REPORT_FIELDS)
        .distinct()
        .withColumn("actual_source", empty_as_null(normal_source()))
        .drop("source_system")
    )


@dataclass(frozen=True)
class SourceModel:
    """A source classifier based on training row counts per feature combination and source."""

    counts: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "SourceModel":
        """Fit the model on reports with a non-null ``actual_source``."""
        features = _feature_columns()
        training = labelled.filter("actual_source IS NOT NULL").withColumns(features)
        return cls(
            materialize(
                training.groupBy(*features, "actual_source").count(), "source-model"
            )
        )

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add ``predicted_source``, which is null only if there was no labelled training data."""
        rows = reports.withColumns(_feature_columns())
        prediction_cols = []
        for level, (features, min_support) in enumerate(_BACKOFF_LEVELS):
            prediction_cols.append(f"_guess_{level}")
            lookup = self._commonest(features, min_support).withColumnRenamed(
                "guess", prediction_cols[-1]
            )
            rows = rows.join(broadcast_if_small(lookup), list(features), "left")
        predicted = coalesce(*prediction_cols, self._commonest((), 1).scalar())
        return rows.select(*reports.columns, predicted.alias("predicted_source"))

    def _commonest(self, features: tuple[str, ...], min_support: int) -> DataFrame:
        sort_key = struct(-col("rows"), "actual_source")
        return (
            self.counts.groupBy(*features, "actual_source")
            .agg(F.sum("count").alias("rows"))
            .groupBy(*features)
            .agg(
                min_by("actual_source", sort_key).alias("guess"),
                F.sum("rows").alias("seen"),
            )
            .filter(col("seen") >= min_support)
            .drop("seen")
        )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on rows with a known source, or None if there are none."""
    is_correct = col("predicted_source") == col("actual_source")
    return predictions.select(avg(is_correct.cast("int"))).first()[0]


def _feature_columns() -> dict[str, Column]:
    raw_ts = coalesce("event_ts", lit(""))
    abs_amount = F.abs(finite_or_null(to_amount(col("metric_value"))))
    magnitude_bucket = floor(2 * log2(abs_amount)).cast("string")
    return {
        "time_shape": translate(raw_ts, "012345678", "9" * 9),
        "id_prefix": substring(coalesce("event_id", lit("")), 1, 3),
        "time_zone": regexp_extract(raw_ts, r"[+-]\d\d:\d\d", 0),
        "magnitude": coalesce(magnitude_bucket, lit("")),
    }
