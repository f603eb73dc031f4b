"""Strict JSON and value parsers that return null instead of raising on invalid input."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Common and general ISO-8601 timestamp formats. Both require a time zone, as a timestamp is ambiguous without one.
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)\z"
_COMMON_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?" + _TIMEZONE_PATTERN
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    + _TIMEZONE_PATTERN
)

# Two Unicode noncharacters, which are reserved for internal use such as sentinels.
NUMBER_MARKER = "\ufdd0\ufdd1"

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SMALL_INT_PATTERN = r"\d{1,18}+(?![\d.eE])"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key in variants, as structs do. By default, variant parsing rejects them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def quote_json_numbers(text: Column) -> Column:
    """Quote JSON numbers with a `NUMBER_MARKER` prefix so that parsers cannot reformat them.

    Unsigned integers of up to 18 digits are left unchanged.
    """
    pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN}|{_SMALL_INT_PATTERN})*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    quoted_json = F.regexp_replace(text, pattern, f'$1"{NUMBER_MARKER}$2"')
    return F.when(
        text.rlike(r"[:,\[]\s*+(?:-|\d++[.eE]|\d{19})"), quoted_json
    ).otherwise(text)


def unquote_json_numbers(text: Column) -> Column:
    """Reverse `quote_json_numbers` on a single value or a JSON string, restoring the original number literals."""
    return F.regexp_replace(text, f'^{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*+)"', "$1")


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as exactly one JSON value of `data_type`, returning null otherwise.

    At the top level, `from_json` accepts a single object as an array and ignores trailing content.
    Wrapping the value in an object that ends with a required sentinel field prevents both.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    parsed = F.from_json(
        wrapped, f"value {data_type}, closed boolean", _STRICT_JSON_OPTIONS
    )
    return F.get(F.filter(F.array(parsed), lambda wrapper: wrapper["closed"]), 0)[
        "value"
    ]


def json_elements(text: Column) -> Column:
    """Parse a JSON array into strings, returning null if `text` is not a valid array."""
    return _parse_json_strict(text, "array<string>")


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into variants, returning null if `text` is not a valid array.

    Requires `allow_duplicate_json_keys`. An element that still cannot be parsed as a variant is kept
    as a string, without affecting the other elements.
    """
    return F.coalesce(
        _parse_json_strict(text, "array<variant>"),
        F.transform(
            json_elements(text),
            lambda item: F.coalesce(F.try_parse_json(item), item.try_cast("variant")),
        ),
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map of strings, returning null if `text` is not a valid object."""
    return _parse_json_strict(text, "map<string,string>")


def parse_json_record(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. `string` fields accept any value, storing non-strings as JSON."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_records(text: Column, schema: str) -> Column:
    """Parse a JSON array into structs, returning null if `text` is not a valid array.

    A single non-object element fails the typed parse. Only then is the array reparsed element by element
    to recover the other records. String elements are never treated as records, even if they contain JSON.
    """

    def parse_element(element: Column, variant: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(variant).eqNullSafe("STRING"),
            parse_json_record(element, schema),
        )

    variants = F.coalesce(
        _parse_json_strict(text, "array<variant>"), F.array().cast("array<variant>")
    )
    return F.coalesce(
        _parse_json_strict(text, f"array<{schema}>"),
        F.zip_with(json_elements(text), variants, parse_element),
    )


def serialize_json(value: Column | str) -> Column:
    """Serialize a nested value to JSON losslessly, keeping nulls and writing UTC timestamps to the microsecond."""
    return F.to_json(
        value,
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": JSON_TIME_FORMAT,
        },
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp using its UTC offset, returning null for any other input."""
    normalized = F.regexp_replace(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
        ":(?=[:.])",
        ":00",
    )
    return (
        F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, returning null for any other input."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, including forms like `12.0` or `1.2E3`, returning null for any other input."""
    number = F.when(
        text.rlike(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d{1,3})?\z"), text
    ).try_cast("double")
    is_integer = number == F.rint(number)
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(is_integer, text.try_cast("decimal(19, 0)").try_cast("bigint")),
    )
