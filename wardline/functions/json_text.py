"""Strict parsing and lossless serialization of JSON objects stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}
_SENTINEL_FIELD = "_end_of_text"

_INSIDE_STRING = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_INSIDE_STRING})"|(-?[0-9][0-9.eE+-]*+)'
_TAGGED_STRING_OR_NUMBER = rf'("):({_INSIDE_STRING}")|"([^:]++):"'


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse a complete JSON object into a struct of ``fields_ddl``, or return null for any other text.

    Missing fields and type mismatches become null, except that a string field accepts any value as
    text. For duplicate keys, the last value is used.
    """

    def extract_if_valid(parsed: Column) -> Column:
        # A corrupt record means a type mismatch or a syntax error. Only then is the text parsed a second time.
        is_valid = parsed["trouble"].isNull() | is_json_object(text)
        return F.when(
            _is_fully_parsed(parsed, text) & is_valid,
            F.get(parsed["pair"], 0).dropFields(_SENTINEL_FIELD),
        )

    return F.when(
        _starts_as_object(text),
        let(_parse_with_sentinel(text, f"{fields_ddl}, "), extract_if_valid),
    )


def extract_raw_literals(text: Column | str) -> Column:
    """Extract the source text of values that ``parse_json_object`` might reformat, such as ``1e2``.

    Expects a valid JSON object. Returns a map by key, or null in the common case where all numbers are plain integers.
    """
    might_differ = F.regexp_like(text, F.lit(r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"))
    literals = F.filter(
        parse_object_entries(text), lambda entry: entry["value"].rlike(r"\A[-0-9\[{]")
    )
    return F.when(might_differ, F.map_from_entries(literals))


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    is_complete = let(
        _parse_with_sentinel(text, ""), lambda parsed: _is_fully_parsed(parsed, text)
    )
    return (_starts_as_object(text) & is_complete).eqNullSafe(True)


def parse_object_entries(text: Column | str) -> Column:
    """Parse a valid JSON object into entries of ``key`` and JSON-encoded ``value``, in source order.

    Numbers keep their original digits. A duplicate key keeps its first position and its last value.
    """
    # Spark's parser would shorten numbers and not distinguish "1" from 1, so tag them as ":1" and "1:" first.
    tagged = F.regexp_replace(text, _STRING_OR_NUMBER, '"$2:$1"')

    def untag(entry: Column) -> Column:
        value = entry["value"]
        json_value = (
            F.when(value.startswith(":"), json_string(F.substr(value, F.lit(2))))
            .when(value.endswith(":"), F.rtrim(value, F.lit(":")))
            .otherwise(
                F.coalesce(
                    F.regexp_replace(value, _TAGGED_STRING_OR_NUMBER, "$1$2$3"),
                    F.lit("null"),
                )
            )
        )
        return json_entry(F.substr(entry["key"], F.lit(2)), json_value)

    def deduplicate_keys(entries: Column) -> Column:
        keys = F.array_distinct(entries["key"])
        last_per_key = F.transform(
            keys,
            lambda key: F.element_at(F.filter(entries, lambda e: e["key"] == key), -1),
        )
        return F.when(F.size(keys) == F.size(entries), entries).otherwise(last_per_key)

    return F.transform(
        let(
            F.map_entries(F.from_json(tagged, "map<string, string>")), deduplicate_keys
        ),
        untag,
    )


def json_entry(key: Column | str, value: Column) -> Column:
    """Build a key-value struct in the format returned by ``parse_object_entries``."""
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def entries_to_json(entries: Column | str) -> Column:
    """Serialize entries as a JSON object, preserving their order."""
    members = F.transform(
        entries,
        lambda entry: F.concat(json_string(entry["key"]), F.lit(":"), entry["value"]),
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def json_string(text: Column) -> Column:
    """Encode text as a JSON string without escaping non-ASCII characters."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )


def string_value(value: Column) -> Column:
    """Return a variant as a string if it holds a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column) -> Column:
    """Return a variant as a double if it holds a JSON number, otherwise null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def _starts_as_object(text: Column | str) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _parse_with_sentinel(text: Column | str, fields_ddl: str) -> Column:
    """Parse the text as an array element followed by a sentinel, which is reached only if the text is well formed.

    Calling ``from_json`` directly would accept trailing garbage and return partial results for a truncated object.
    """
    length = F.octet_length(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        length,
        F.lit("}]}"),
    )
    return F.from_json(
        wrapped,
        f"pair array<struct<{fields_ddl}{_SENTINEL_FIELD} int>>, trouble string",
        _STRICT_JSON_OPTIONS,
    )


def _is_fully_parsed(parsed: Column, text: Column | str) -> Column:
    return (F.size(parsed["pair"]) == 2) & (
        F.get(parsed["pair"], 1)[_SENTINEL_FIELD] == F.octet_length(text)
    )
