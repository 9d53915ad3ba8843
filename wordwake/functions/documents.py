"""Strict JSON parsing for payloads that may be truncated, contain type mismatches or not be JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Spark inlines a projected expression into every filter that references it. It cannot inline
    generator output, so the expression is wrapped in an ``explode`` of a single-element array.
    """
    return F.explode(F.array(expression))


def parse_json_with_checksum(payload: Column, fields_ddl: str) -> Column:
    """Parse the declared fields of a payload for validation by `get_validated_fields`.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    payload is parsed as the middle element of an array, between two copies of its checksum. The
    array only parses as checksum, object, checksum if the payload is exactly one object.
    """
    checksum_json = F.concat(F.lit('{"_seal":"'), _checksum(payload), F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        checksum_json,
        F.lit(","),
        payload,
        F.lit(","),
        checksum_json,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}, _seal string>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )


def get_validated_fields(parsed: Column, payload: Column) -> Column:
    """Return the declared fields if the payload is a single valid JSON object matching the schema, else null."""
    header, trailer = (F.get(parsed["items"], index) for index in (0, 2))
    checksums_match = (header["_seal"] == trailer["_seal"]) & (
        trailer["_seal"] == _checksum(payload)
    )
    return F.when(
        parsed["malformed"].isNull() & checksums_match, get_unvalidated_fields(parsed)
    )


def get_unvalidated_fields(parsed: Column) -> Column:
    """Return the declared fields that parsed successfully, ignoring errors in the others."""
    return F.get(parsed["items"], 1)


def json_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def get_raw_json_value(variant: Column, key: str, payload: Column) -> Column:
    """Return a key's variant as a string, reading numbers from the payload as variants normalize ``5.0`` to 5."""
    numeric_literals = F.regexp_extract_all(
        payload, F.lit(rf'"{key}"\s*:\s*([-\d][-+.\deE]*)'), 1
    )
    matching_literals = F.filter(
        numeric_literals,
        lambda literal: literal.try_cast("double") == variant.try_cast("double"),
    )
    raw_number = F.coalesce(
        F.try_element_at(matching_literals, F.lit(-1)),
        variant.try_cast("double").cast("string"),
    )
    return F.when(
        F.schema_of_variant(variant).rlike("^(DECIMAL|DOUBLE)"), raw_number
    ).otherwise(variant.try_cast("string"))


def _checksum(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")
