"""JSON demand messages, history-store keys and forecast rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast import config as C

# Accepted shape of a message's pickup_hour: date, 'T' or one space, time with seconds,
# an optional fraction of 1 to 6 digits, and no zone suffix.
MESSAGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# ISO form used when publishing messages and building store keys.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"

# Decode outcomes of a message, in the order the rules are checked.
MESSAGE_REASONS = ("malformed", "missing_field", "bad_type", "bad_time", "out_of_range")

# JSON values that parse to one of these variant types are JSON integers.
INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_document(value: Column) -> Column:
    """The raw bytes as a ``VARIANT``; null unless they are UTF-8 text holding one valid JSON value.

    The parser ignores what follows a value, so the text is parsed as the first item of a list that must
    end with the text's own hash.
    """
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    mark = F.xxhash64(text).cast("string")
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    return F.when(F.try_variant_get(items, "$[1]", "string") == mark, F.variant_get(items, "$[0]", "variant"))


def is_json_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def json_field(doc: Column, name: str) -> Column:
    """A top-level field as a ``VARIANT``: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(doc, f"$.{name}", "variant")


def is_json_integer(field: Column) -> Column:
    return F.coalesce(F.schema_of_variant(field).isin(list(INTEGRAL_TYPES)), F.lit(False))


def is_json_string(field: Column) -> Column:
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))


def is_missing(field: Column) -> Column:
    return field.isNull() | F.coalesce(F.is_variant_null(field), F.lit(False))


def json_integer(field: Column) -> Column:
    """The field as ``bigint`` when it is a JSON integer, else null."""
    return F.when(is_json_integer(field), F.try_variant_get(field, "$", "bigint"))


def json_digits(field: Column) -> Column:
    """The field as ``bigint`` when it is text of ASCII digits alone that fits one, else null."""
    text = json_string(field)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def json_string(field: Column) -> Column:
    """The field as text when it is a JSON string, else null."""
    return F.when(is_json_string(field), F.variant_get(field, "$", "string"))


def parse_local_time(text: Column, pattern: str) -> Column:
    """``TIMESTAMP_NTZ`` of ``text`` when it has the accepted shape and is a real date and time."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def iso_hour_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a ``TIMESTAMP_NTZ``."""
    return F.date_format(ts, ISO_SECONDS)


def encode_message(zone: Column, hour: Column, count: Column) -> Column:
    """Compact JSON ``{"zone_id":Z,"pickup_hour":"...","trip_count":N}`` of one panel row."""
    return F.to_json(
        F.struct(zone.cast("long").alias("zone_id"), iso_hour_text(hour).alias("pickup_hour"),
                 count.cast("long").alias("trip_count"))
    )


def store_key(zone: Column, hour: Column) -> Column:
    """Online-store key ``zone:{id}:{ISO hour}``."""
    return F.concat(F.lit("zone:"), zone.cast("long").cast("string"), F.lit(":"), iso_hour_text(hour))


def clamp_round(pred: Column, digits: int = 2) -> Column:
    """Forecast floored at 0 and rounded half to even; null stays null."""
    return F.when(pred.isNotNull(), F.bround(F.greatest(pred.cast("double"), F.lit(0.0)), digits))


def zone_in_domain(zone: Column) -> Column:
    return zone.between(C.ZONE_MIN, C.ZONE_MAX)
