"""Parsing and serialization for the JSON wire format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.values import finite_or_null
from tillwatch.schemas import TRANSACTION_SCHEMA, to_ddl

_WIRE_FIELDS = {**TRANSACTION_SCHEMA, "timestamp": "string"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(value: Column, schema: dict[str, str] = _WIRE_FIELDS) -> Column:
    """Parse a payload into a struct, or return null unless it is exactly one UTF-8 JSON object.

    The default schema includes all transaction fields and leaves the timestamp as a string.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the payload is parsed
    as the first element of an array, followed by a sentinel containing the payload's checksum. The sentinel is
    only parsed as the second element if the payload is exactly one value.
    """
    text = value.cast("string")
    checksum = F.crc32(value).cast("string")
    wrapped = F.concat(
        F.lit("["),
        F.try_validate_utf8(text),
        F.lit(',{"transaction_id":'),
        checksum,
        F.lit("}]"),
    )
    elements = F.from_json(
        wrapped, f"array<struct<{to_ddl(schema)}>>", _STRICT_JSON_OPTIONS
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = (F.array_size(parsed) == 2) & (
            F.get(parsed, 1)["transaction_id"] == checksum
        )
        return F.when(is_valid, F.get(parsed, 0))

    # Bind the array to a lambda variable so it is parsed once, however often ``extract_payload`` references it.
    return F.get(F.transform(F.array(elements), extract_payload), 0)


def to_json_line(schema: dict[str, str], time_format: str) -> Column:
    """Serialize the schema's columns as one-line JSON with UTC timestamps. Nulls and non-finite numbers become null."""
    fields = [
        finite_or_null(name).alias(name) if dtype == "double" else name
        for name, dtype in schema.items()
    ]
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": time_format,
    }
    return F.to_json(F.struct(*fields), options)
