"""Strict parsing of JSON objects in a binary ``payload`` column.

Each payload is parsed once to extract the requested fields as strings, which is almost always
enough. It is reparsed only when needed to distinguish a missing key from an explicit null, or the
number 5 from the string "5".

Spark's JSON parsers ignore trailing content after the first value. To detect it, the payload's
checksum is appended before parsing; reading it back confirms the payload was one complete value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import literal_map
from tillstream.schemas import to_ddl

# Maps VARIANT type names to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Spark's parser reformats the numbers 1.50, 1e400 and -0 as the strings 1.5, "Infinity" and 0.
_MAYBE_REFORMATTED_PATTERN = r'^(?:-?\d+\.\d|0\z|"-?Infinity"|[\[{])'
# Captures everything up to the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# A Unicode noncharacter, reserved for internal use. Marks numbers converted to strings.
_SENTINEL = "\ufdd0"


def extract_json_fields(
    df: DataFrame, keys: Sequence[str], text_keys: Sequence[str]
) -> DataFrame:
    """Extract each of ``keys`` into a string column of the same name and add ``is_object``.

    ``is_object`` is also false for empty objects. Numbers under ``text_keys`` keep their original
    formatting. The other functions in this module operate on the result.
    """
    text, fields = F.col("text"), F.col("members")
    ends_with_brace = text.endswith("}")
    prefix = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    checksummed = F.when(
        ends_with_brace, F.concat(prefix, F.lit(',"end":'), _checksum(), F.lit("}"))
    )
    schema = to_ddl(dict.fromkeys((*keys, "end", "damaged"), "string"))
    is_complete = F.col("parsed.damaged").isNull() & (
        F.col("parsed.end") == _checksum()
    )

    needs_reparse = reduce(
        or_, (fields[key].rlike(_MAYBE_REFORMATTED_PATTERN) for key in text_keys)
    )
    reparse_columns = {
        "keys": F.when(text.contains("null"), F.json_object_keys(text)),
        "quoted": F.when(
            needs_reparse,
            F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'),
        ),
    }

    def extract_field(key: str) -> Column:
        quoted = F.get_json_object("quoted", f"$.{key}")
        original_text = F.regexp_replace(
            quoted, f'^{_SENTINEL}|"{_SENTINEL}([^"]*)"', "$1"
        )
        return (
            F.coalesce(original_text, fields[key]) if key in text_keys else fields[key]
        )

    return (
        df.withColumn("text", _utf8_text())
        .withColumn(
            "text",
            F.when(ends_with_brace, text).otherwise(F.rtrim(text, F.lit(" \t\r\n"))),
        )
        .withColumn("parsed", F.from_json(checksummed, schema, _STRICT_JSON))
        .withColumn("members", F.when(is_complete, F.col("parsed")))
        .withColumns(reparse_columns)
        .withColumns(
            {
                "is_object": fields.isNotNull(),
                **{key: extract_field(key) for key in keys},
            }
        )
    )


def non_object_reason() -> Column:
    """Classify rows where ``is_object`` is false: 'bad_json', 'not_object', or null for ``{}``."""
    return F.when(
        _unwrap_if_complete(_parse_with_checksum()).isNull(), "bad_json"
    ).when(~F.col("text").endswith("}"), "not_object")


def is_absent(key: str) -> Column:
    return F.col("members")[key].isNull() & ~F.array_contains("keys", key).eqNullSafe(
        True
    )


def is_string(key: str) -> Column:
    """Check for a JSON string. A leading letter implies one, except for true and false."""
    is_unambiguous_string = F.col("members")[key].rlike(r"^(?!true\z|false\z)[A-Za-z]")
    return F.when(is_unambiguous_string, True).otherwise(
        json_field_type(key).eqNullSafe("string")
    )


def json_field_type(key: str) -> Column:
    document = F.try_parse_json(F.col("payload").cast("string"))
    return json_value_type(F.try_variant_get(document, f"$.{key}", "variant"))


def with_parsed_payload(df: DataFrame) -> DataFrame:
    """Parse the payload into a VARIANT ``document``, null unless it is one UTF-8 JSON value."""
    parsed = df.withColumn("pair", _parse_with_checksum())
    return parsed.withColumn("document", _unwrap_if_complete(F.col("pair"))).drop(
        "pair"
    )


def json_value_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_by_prefix = literal_map(
        {name[:4]: json_type for name, json_type in _JSON_TYPES.items()}
    )
    return type_by_prefix[F.substring(F.schema_of_variant(value), 1, 4)]


def _utf8_text() -> Column:
    return F.try_validate_utf8(F.col("payload").cast("string"))


def _checksum() -> Column:
    return F.crc32("payload").cast("string")


def _parse_with_checksum() -> Column:
    return F.try_parse_json(
        F.concat(F.lit("["), _utf8_text(), F.lit(","), _checksum(), F.lit("]"))
    )


def _unwrap_if_complete(pair: Column) -> Column:
    is_complete = F.try_variant_get(pair, "$[1]", "string") == _checksum()
    return F.when(is_complete, F.try_variant_get(pair, "$[0]", "variant"))
