"""Strict parsers for untrusted text. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# From the previous match, consume quoted strings and non-numeric text, then capture the next JSON number value.
_NEXT_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_JSON_NUMBER})(?=\s*[,\]}}])'
)

# A date, "T" or a space, a time with up to six fractional digits, and an optional "Z" or UTC offset.
_TIMESTAMP = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)
# An optional minus sign, one to ten digits, and up to two decimal places.
_AMOUNT = r"\A-?\d{1,10}(?:\.\d{1,2})?\z"


def parse_json_envelope(
    text: Column, schema_ddl: str, numbers_as_written: bool = False
) -> Column:
    """Parse ``text`` against ``schema_ddl``; use :func:`extract_json_object` to unwrap the result.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array whose second element holds its checksum, which the parser reaches only if
    the text is exactly one value. The parser also reformats numbers (``12.500`` becomes ``12.5``), so
    ``numbers_as_written`` quotes them before parsing to preserve their original format.
    """
    payload = (
        F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"') if numbers_as_written else text
    )
    envelope_json = F.concat(
        F.lit("["),
        payload,
        F.lit(',{"_seal":"'),
        _envelope_checksum(text),
        F.lit('"}]'),
    )
    return F.from_json(
        envelope_json, f"array<struct<{schema_ddl}, _seal string>>", _STRICT_JSON
    )


def extract_json_object(envelope: Column, text: Column) -> Column:
    """Return the parsed struct, or null unless ``text`` is exactly one complete JSON object."""
    return F.when(
        F.get(envelope, 1)["_seal"] == _envelope_checksum(text), F.get(envelope, 0)
    )


def _envelope_checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp and convert it to UTC. Timestamps without an offset are assumed to be UTC."""
    local_ts = F.regexp_extract(text, _TIMESTAMP, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, _TIMESTAMP, 2)
    return F.when(offset == "", local_ts).otherwise(
        local_ts - offset.try_cast("interval hour to minute")
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount as a decimal, rejecting exponents, thousands separators and more than two decimal places."""
    return F.when(text.rlike(_AMOUNT), text.try_cast("decimal(12,2)"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or all spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""
