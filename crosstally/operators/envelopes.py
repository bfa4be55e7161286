"""Parse and validate incoming alert envelopes and their records and messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat_ws,
    expr,
    json_object_keys,
    lit,
    posexplode,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from crosstally.functions import strict_json
from crosstally.schemas import ALERT_FIELDS
from crosstally.support.frames import computed_once, count_rows_by_key

RECORD_KEY = ("envelope_id", "record_pos")
ACCEPTED = "accepted"


def run_envelope_id(environment: str) -> Column:
    """Return a deterministic envelope id per run and environment, stable across redeliveries."""
    return xxhash64(lit(environment), "execution_date", "run_id").alias("envelope_id")


def wrap_messages(messages: DataFrame, environment: str) -> DataFrame:
    """Wrap each outbox message in its own SNS envelope, as the handler would receive it.

    The id and timestamp come from the run metadata. The handler therefore treats each run's alert
    as new, even if its text matches an earlier one, and redelivering the outbox is idempotent.
    """
    envelope_id = run_envelope_id(environment)
    attribute = struct(lit("String").alias("Type"), col("severity").alias("Value"))
    notification = struct(
        F.hex(envelope_id).alias("MessageId"),
        col("subject").alias("Subject"),
        col("message").alias("Message"),
        struct(attribute.alias("severity")).alias("MessageAttributes"),
    )
    records = array(struct(notification.alias("Sns")))
    return messages.select(
        envelope_id,
        lit(environment).alias("environment"),
        col("started_at").alias("received_at"),
        to_json(struct(records.alias("Records"))).alias("envelope_json"),
    )


def explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode each envelope's ``Records`` array; envelopes without one produce no rows.

    ``message`` and ``message_id`` are null unless the record holds them as strings.
    """
    raw_json = col("envelope_json")
    body = col("body")
    parsed = strict_json.parse_object(raw_json, "Records array<variant>")
    records = when(strict_json.is_object(raw_json, body), body["Records"])

    def extract_string(path: str) -> Column:
        return strict_json.string_or_null(try_variant_get("record", path, "variant"))

    return (
        computed_once(envelopes.withColumn("body", parsed), "body")
        .select("*", posexplode(records).alias("record_pos", "record"))
        .select(
            *RECORD_KEY,
            "environment",
            "received_at",
            extract_string("$.Sns.MessageId").alias("message_id"),
            extract_string("$.Sns.Message").alias("message"),
        )
    )


def parse_messages(
    df: DataFrame, column: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Validate the alert JSON in a column; add ``outcome``, ``missing_keys`` and the alert fields.

    A message is accepted if it is a single JSON object with the five alert keys and all
    ``extra_keys``. Only key presence is validated: a count that is not a JSON integer becomes
    null, and any other non-string value becomes its JSON text.
    """
    raw_json, body = col(column), col("_body")
    required = sorted([*ALERT_FIELDS, *extra_keys])
    fields = (
        f"{key} {'variant' if key == 'issues_count' else 'string'}" for key in required
    )
    # Only reparse messages with a null field, to distinguish missing keys from explicit nulls.
    has_nulls = expr(" OR ".join(f"_body.{key} IS NULL" for key in required))
    missing_keys = array_join(
        array_except(lit(required), json_object_keys(raw_json)), ","
    )
    outcome = (
        when(raw_json.isNull(), "no_message")
        .when(~strict_json.is_object(raw_json, body), "not_object")
        .when(has_nulls & (missing_keys != ""), "missing_keys")
        .otherwise(ACCEPTED)
    )
    values = {key: body[key] for key in ALERT_FIELDS}
    values["issues_count"] = strict_json.integer_or_null(values["issues_count"])
    is_accepted = col("outcome") == ACCEPTED
    return (
        df.withColumn("_body", strict_json.parse_object(raw_json, ", ".join(fields)))
        .withColumn("outcome", outcome)
        .transform(computed_once, "_body", "outcome")
        .withColumn(
            "missing_keys", when(col("outcome") == "missing_keys", missing_keys)
        )
        .withColumns({key: when(is_accepted, value) for key, value in values.items()})
        .drop("_body")
    )


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return each record's outcome, with alert fields if accepted or the raw ``message`` if not."""
    records = parse_messages(explode_records(envelopes), "message")
    return records.withColumn(
        "message", when(col("outcome") != ACCEPTED, col("message"))
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that contain a valid alert."""
    return records.filter(col("outcome") == ACCEPTED)


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records with their rejection reason and raw message."""
    reason = concat_ws(": ", "outcome", "missing_keys")
    return records.filter(col("outcome") != ACCEPTED).select(
        *RECORD_KEY, "environment", "received_at", reason.alias("reason"), "message"
    )


def summarize_outcomes(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """Count ``processed`` records and ``errors`` per envelope, including empty envelopes."""
    return count_rows_by_key(
        ["envelope_id"],
        received=envelopes,
        processed=accepted(records),
        errors=rejected(records),
    ).drop("received")
