"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores trailing content after the first value, and coerces any value
into a string field. These wrappers enforce RFC 8259 and the declared types. Clean input is parsed once; only input
that is flagged as corrupt or has ambiguous types is parsed again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_size,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hirefunnel.functions.binding import let
from hirefunnel.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'

# Matches string field values that may have been coerced from an array, object, boolean or number.
_AMBIGUOUS_TYPE_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.\deE]++)\z)'

# Matches an array or object with no nested containers.
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\]}}]'

# Matches a flat container, a string, a run of non-structural characters, or a single bracket or comma.
_TOKEN_PATTERN = rf'(?s){_FLAT_CONTAINER_PATTERN}|{_STRING_PATTERN}|[^"\[\]{{}},]++|.'


def parse_json_object(text: Column, schema: Schema) -> Column:
    """Parse the string and integer fields in `schema`, or return null unless `text` is exactly one valid JSON object.

    A type mismatch sets that field to null without affecting the others. For duplicate keys, the last value is used.
    """
    checksum = _checksum(text)
    wrapped = _wrap_with_checksum(text, concat(lit('{"_seal":'), checksum, lit("}")))
    string_fields = [name for name, sql_type in schema.items() if sql_type == "string"]

    def revalidate(values: Column) -> Column:
        def enforce_types(blanked: Column) -> Column:
            numbers = {
                name: blanked[name].try_cast(schema[name])
                for name in schema
                if name not in string_fields
            }
            strings = {
                name: when(blanked[name] == "", values[name]) for name in string_fields
            }
            return struct(
                *({**numbers, **strings}[name].alias(name) for name in schema)
            )

        # The parser skips over both type and syntax errors in requested fields. With no fields requested,
        # any error it reports must be a syntax error.
        is_well_formed = from_json(wrapped, "faulty string", _STRICT_JSON_OPTIONS)[
            "faulty"
        ].isNull()
        blanked = from_json(
            _blank_string_values(text),
            to_ddl(dict.fromkeys(schema, "string")),
            _STRICT_JSON_OPTIONS,
        )
        return when(is_well_formed, let(blanked, enforce_types))

    def unwrap(parsed: Column) -> Column:
        values = get(parsed["items"], 0)
        needs_recheck = parsed["faulty"].isNotNull()
        for name in string_fields:
            needs_recheck |= values[name].rlike(_AMBIGUOUS_TYPE_PATTERN)
        is_object = (get(parsed["items"], 1)["_seal"] == checksum) & values.isNotNull()
        return when(
            is_object,
            when(needs_recheck, revalidate(values)).otherwise(
                values.dropFields("_seal")
            ),
        )

    return let(
        from_json(
            wrapped,
            f"items array<struct<{to_ddl(schema)}, _seal string>>, faulty string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def split_json_array(text: Column) -> Column:
    """Return the raw JSON of each array item, or null if `text` is not a valid JSON array.

    Items are extracted verbatim however deeply they nest, so numbers keep all their digits and strings their quotes.
    """
    return _when_valid_array(text, _extract_items(text))


def json_array_head(text: Column) -> Column:
    """Like `split_json_array`, but keep only the first item. Skips splitting the rest unless that item is nested."""
    flat_item = regexp_extract(text, rf"\A\s*+\[\s*+({_FLAT_CONTAINER_PATTERN})", 1)
    first_item = let(
        flat_item,
        lambda item: when(item != "", item).otherwise(get(_extract_items(text), 0)),
    )
    return _when_valid_array(text, array(first_item))


def infer_field_types(text: Column) -> Column:
    """Return (field_name, json_type) for each top-level field of a valid object. Duplicate keys use the last value."""

    def describe_fields(entries: Column) -> Column:
        names = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(names, entry["key"]) == index + 1,
        )
        return transform(
            when(size(array_distinct(names)) == size(entries), entries).otherwise(
                deduplicated
            ),
            lambda entry: struct(
                entry["key"].alias("field_name"),
                _json_type(entry["value"]).alias("json_type"),
            ),
        )

    return let(
        reverse(
            map_entries(
                from_json(
                    _blank_string_values(text),
                    "map<string, string>",
                    _STRICT_JSON_OPTIONS,
                )
            )
        ),
        describe_fields,
    )


def _when_valid_array(text: Column, items: Column) -> Column:
    """Return `items` truncated to the length of the array in `text`, or null unless it is exactly one valid array."""
    checksum = _checksum(text)
    parsed = from_json(
        _wrap_with_checksum(text, concat(lit("["), checksum, lit("]"))),
        "items array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )

    def validate_and_slice(wrapped_items: Column) -> Column:
        count = array_size(get(wrapped_items, 0))
        return when(get(wrapped_items, 1) == array(checksum), F.slice(items, 1, count))

    return let(parsed["items"], validate_and_slice)


def _extract_items(text: Column) -> Column:
    array_body = regexp_extract(text, r"(?s)\[(.*)\]", 1)
    return let(
        regexp_extract_all(array_body, lit(_TOKEN_PATTERN), 0),
        _split_at_top_level_commas,
    )


def _split_at_top_level_commas(tokens: Column) -> Column:
    """Split tokenized JSON into item strings at the commas outside any brackets.

    A top-level comma is preceded by equal numbers of opening and closing brackets. Its index is therefore the same
    whether the closing or the opening brackets are filtered out, so there is no need to track nesting depth.
    """

    def find_comma_positions(*excluded: str) -> Column:
        filtered = F.filter(tokens, lambda token: ~token.isin(*excluded))
        return array_compact(
            transform(filtered, lambda token, position: when(token == ",", position))
        )

    # Valid JSON cannot contain this control character unescaped, so it is a safe separator.
    sep = "\x01"
    delimited = array_join(
        transform(tokens, lambda token: when(token == ",", sep).otherwise(token)), ""
    )
    positions = find_comma_positions("]", "}"), find_comma_positions("[", "{")
    commas = zip_with(
        *positions, lambda left, right: when(left == right, sep).otherwise(",")
    )
    parts = zip_with(
        split(delimited, sep), commas, lambda part, comma: concat_ws("", part, comma)
    )
    return transform(
        split(array_join(parts, ""), sep), lambda item: btrim(item, lit(" \t\r\n"))
    )


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column, checksum_item: Column) -> Column:
    """Build a JSON document whose `items` array holds `text` followed by a sentinel item containing its checksum.

    The checksum is parsed as the second item only if `text` is not truncated and contains no extra values.
    """
    return concat(lit('{"items":['), text, lit(","), checksum_item, lit("]}"))


def _blank_string_values(text: Column) -> Column:
    """Replace every string value in valid JSON with "", preserving field names."""
    return regexp_replace(
        text, rf'({_STRING_PATTERN}\s*+:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )


def _json_type(value: Column) -> Column:
    """Infer the JSON type of a value that was parsed as a string after `_blank_string_values`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )
