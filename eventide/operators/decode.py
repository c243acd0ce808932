"""Decoding of log records and shop events into typed columns with a status flag.

Both decoders parse the JSON text once into a VARIANT and read every field through an
explicit schema with exact JSON types (see :mod:`eventide.functions.jsonfields`). Rows that
cannot be used are kept and flagged instead of failing the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.functions import jsonfields as J
from eventide.functions.times import epoch_millis_to_ts, strict_iso_millis

# Status values of a decoded record.
OK, BAD_JSON, BAD_TIME, NULL_VALUE = "ok", "bad_json", "bad_time", "null_value"

# Fields read from a sensor log record: JSON name -> type. Event time is the text field
# ``timestamp`` and is parsed separately.
LOG_RECORD_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("sys_log_type", StringType()),
    StructField("type", StringType()),
    StructField("sensor", StringType()),
    StructField("id.orig_h", StringType()),
    StructField("id.resp_h", StringType()),
    StructField("id.resp_p", LongType()),
    StructField("orig_bytes", LongType()),
    StructField("resp_bytes", LongType()),
    StructField("conn_state", StringType()),
    StructField("query", StringType()),
    StructField("host", StringType()),
    StructField("server_name", StringType()),
])

# Output column names for JSON names that are not valid plain identifiers.
LOG_COLUMN_NAMES = {"id.orig_h": "orig_h", "id.resp_h": "resp_h", "id.resp_p": "resp_p"}

# Fields read from a shop event payload. ``orderid`` (the event time) is read separately,
# since it may be a JSON integer or a string of digits.
SHOP_PAYLOAD_SCHEMA = StructType([
    StructField("userid", StringType()),
    StructField("behave", StringType()),
    StructField("pay", LongType()),
])


def with_decoded(df: DataFrame, obj: Column, columns: list[Column], barrier: bool) -> DataFrame:
    """Add decoded ``columns`` (built from the parsed record ``_obj``) to ``df``.

    With ``barrier`` the columns are produced by one generator (``inline`` of a one-element
    array), which Spark does not push filters through: a filter right after decoding is then
    evaluated on the decoded values instead of being rewritten into a second JSON parse
    below them. Without it they are a plain projection, which is cheaper when an aggregate
    (such as de-duplication) follows the decoding, since filters do not cross it anyway.
    """
    parsed = df.select(*df.columns, obj.alias("_obj"))
    if barrier:
        return parsed.select(*df.columns, F.inline(F.array(F.struct(*columns))))
    return parsed.select(*df.columns, *columns)


def log_fields(obj: Column, schema: StructType = LOG_RECORD_SCHEMA, names=None) -> list[Column]:
    """Columns for the schema's fields (except ``timestamp``), read from a parsed record."""
    names = names or [f.name for f in schema.fields if f.name != "timestamp"]
    by_name = {f.name: f.dataType for f in schema.fields}
    return [J.typed_field(obj, n, by_name[n]).alias(LOG_COLUMN_NAMES.get(n, n)) for n in names]


def decode_log_records(df: DataFrame, value_col: str = "value",
                       fields=None, keep_value_text: bool = False, barrier: bool = False,
                       time_fallback: Column | None = None) -> DataFrame:
    """Decode topic records.

    Adds ``status`` (``bad_json`` for a null or non-object value, else ``bad_time`` unless the
    string field ``timestamp`` is exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ`` and a real date, else
    ``ok``), ``event_ts`` (UTC, NULL unless ok) and the requested fields of
    :data:`LOG_RECORD_SCHEMA` (all but ``timestamp`` by default). ``fields`` may name a subset
    of JSON fields to read only those. Other input columns are kept; ``value_text`` is kept
    when asked for. ``barrier``: see :func:`with_decoded` (records are usually de-duplicated
    right after decoding, so it is off by default).

    ``time_fallback`` (opt-in, for example ``current_timestamp()`` on a live stream) gives
    records of a JSON object with a bad time that event time instead; they stay flagged
    ``bad_time``. Replayed history should not use it, since "now" would make old records late.
    """
    text = F.col(value_col).cast("string")
    base = df.withColumn("value_text", text) if keep_value_text else df
    obj = F.col("_obj")
    event_ts = strict_iso_millis(J.string_field(obj, "timestamp"))
    status = F.when(obj.isNull(), BAD_JSON).when(event_ts.isNull(), BAD_TIME).otherwise(OK)
    timed = event_ts
    if time_fallback is not None:
        timed = F.when(obj.isNotNull(), F.coalesce(event_ts, time_fallback))
    columns = [status.alias("status"), timed.alias("event_ts"), *log_fields(obj, names=fields)]
    return with_decoded(base, J.parse_object(text), columns, barrier)


def timed_log_records(df: DataFrame, fields=None, value_col: str = "value") -> DataFrame:
    """Only the records with a usable event time (status ok), decoded."""
    return decode_log_records(df, value_col, fields).where(F.col("status") == OK)


def decode_shop_events(df: DataFrame, payload_col: str = "payload", barrier: bool = True) -> DataFrame:
    """Decode shop event payloads.

    Adds ``status`` (``bad_json`` when the payload is not a JSON object, else ``bad_time``
    unless ``orderid`` is a JSON integer or a string of ASCII digits, else ``ok``),
    ``userid`` and ``behave`` (JSON strings, exact), ``event_ts`` (``orderid`` as epoch
    milliseconds) and ``pay`` (a JSON integer). All decoded fields are NULL for bad JSON.
    The input columns, raw payload included, are kept. ``barrier``: see :func:`with_decoded`
    (events are usually filtered right after decoding, so it is on by default).
    """
    obj = F.col("_obj")
    by_name = {f.name: f.dataType for f in SHOP_PAYLOAD_SCHEMA.fields}
    event_ts = epoch_millis_to_ts(J.digit_text_or_integer(obj, "orderid"))
    status = F.when(obj.isNull(), BAD_JSON).when(event_ts.isNull(), BAD_TIME).otherwise(OK)
    columns = [J.typed_field(obj, "userid", by_name["userid"]).alias("userid"),
               J.typed_field(obj, "behave", by_name["behave"]).alias("behave"),
               event_ts.alias("event_ts"),
               J.typed_field(obj, "pay", by_name["pay"]).alias("pay"),
               status.alias("status")]
    return with_decoded(df, J.parse_object(F.col(payload_col)), columns, barrier)
