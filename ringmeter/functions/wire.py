"""Encode and decode the JSON wire format for call events using only built-in expressions.

The format is stricter than ``from_json``: "12" is not an integer, 417 is not a string, timestamps need a time
zone and trailing content is rejected. It is also more lenient: keys are ASCII case-insensitive and the last
duplicate key wins. ``from_json`` still does all the parsing, through one of two paths:

* Fast path: nearly all payloads have lowercase keys and values that look like the expected type.
  A regex detects these, and they are parsed directly with the event schema.
* Slow path: all others are parsed as maps of raw tokens, which are then matched to fields and cast one by one.
  This is several times slower, but handles every case.

Spark's parser has a nesting limit of about 1,000 levels, so deeper payloads fail to decode.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_json

from ringmeter.functions.clock import RFC_3339_OPTIONS
from ringmeter.schemas import (
    EVENT_DEFAULTS,
    EVENT_FIELDS,
    BOOLEAN,
    INT,
    OPTIONAL_TEXT,
    DOUBLE,
    STRING,
    TIMESTAMP,
)

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'malformed')"""

_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"\d\d\d\d-\d\d-\d\dT{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOURS_MINUTES_PATTERN})"
_JSON_NULL_PATTERN = r"^[ \t\r\n]*+null[ \t\r\n]*+\z"

# Value patterns accepted by the fast path, by data type. The parser does the remaining validation.
_FAST_PATH_VALUE_PATTERNS = {
    STRING: _STRING_PATTERN,
    INT: r"-?\d++",
    TIMESTAMP: f'"{_RFC_3339_PATTERN}"',
    BOOLEAN: "true|false",
    DOUBLE: r"-?\d(?:\.\d++)?(?:[eE]-\d++)?",
}
# Maximum nesting depth of an unknown field's value on the fast path.
_FAST_PATH_MAX_DEPTH = 3

# Raw tokens lose their quotes, so every JSON string is prefixed with this marker before parsing.
_STRING_MARKER = "~"

# SQL templates that cast the token {0} to each data type, returning null on a type mismatch.
# UTC offsets are subtracted manually because a cast rejects offsets beyond 18 hours.
_CAST_TEMPLATES = {
    STRING: f"if(startswith({{0}}, '{_STRING_MARKER}'), substr({{0}}, 2), NULL)",
    INT: "try_cast({0} AS int)",
    DOUBLE: "if(abs(try_cast({0} AS double)) < double('inf'), try_cast({0} AS double), NULL)",
    BOOLEAN: "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END",
    TIMESTAMP: f"""CASE
        WHEN {{0}} NOT RLIKE r'^{_STRING_MARKER}{_RFC_3339_PATTERN}\\z' THEN NULL
        WHEN endswith({{0}}, 'Z') THEN try_cast(substr({{0}}, 2) AS timestamp_ltz)
        ELSE try_cast(substr({{0}}, 2, length({{0}}) - 7) || 'Z' AS timestamp_ltz)
             - cast(substr({{0}}, -6) AS INTERVAL HOUR TO MINUTE) END""",
}


def _null_unless(value: str, condition: str) -> str:
    """Build SQL that evaluates ``value`` once, as ``it``, and returns it if ``condition`` holds, otherwise null."""
    return f"get(filter(array({value}), it -> {condition}), 0)"


def _build_fast_path_pattern() -> str:
    """Build the regex that matches a JSON array of events eligible for the fast path."""
    member_patterns = []
    for data_type, value_pattern in _FAST_PATH_VALUE_PATTERNS.items():
        field_names = "|".join(
            name for name in EVENT_FIELDS if EVENT_FIELDS[name] == data_type
        )
        member_patterns.append(rf'(?:{field_names})"\s*+:\s*+(?:{value_pattern}|null)')

    nested_pattern = _STRING_PATTERN
    for _ in range(_FAST_PATH_MAX_DEPTH):
        nested_pattern = (
            rf'{_STRING_PATTERN}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
        )
    known_fields = "|".join(EVENT_FIELDS)
    member_patterns.append(
        rf'(?!(?:{known_fields})")[a-z0-9_]*+"\s*+:\s*+(?:[-+.\w]++|{nested_pattern})'
    )

    event_pattern = rf'\{{(?:\s*+"(?:{"|".join(member_patterns)})\s*+,?)*+\}}'
    return rf"^\s*+\[(?:\s*+{event_pattern}\s*+,?)*+\]\s*+\z"


def _parse_events_fast_path(json_array: str) -> str:
    """Build SQL that parses a JSON array of events; null if it is malformed or ineligible for the fast path."""
    fields_ddl = ", ".join(
        f"{name} {'timestamp_ltz' if data_type == TIMESTAMP else data_type.simpleString()}"
        for name, data_type in EVENT_FIELDS.items()
    )
    # Wrap the array because from_json only reports unparseable values inside an object.
    wrapped = f"""'{{"events":' || {json_array} || '}}'"""
    parsed = f"from_json({wrapped}, 'events array<struct<{fields_ddl}>>, malformed string', {_STRICT_JSON_OPTIONS})"
    events = _null_unless(parsed, "it.malformed IS NULL") + ".events"
    return f"if({json_array} RLIKE r'{_build_fast_path_pattern()}', {events}, NULL)"


def _parse_token_maps(json_array: str) -> str:
    """Build SQL that parses a JSON array into maps of marker-prefixed key to raw token; null if malformed."""
    marked = f"""regexp_replace({json_array}, r'(?s)"({_STRING_CONTENT_PATTERN}"?)', '"{_STRING_MARKER}$1')"""
    # Append an unmarked sentinel, which no input can forge, to confirm that the whole payload was parsed.
    wrapped = f"""'{{"parts":[' || {marked} || ',[{{"end":true}}]]}}'"""
    schema = "parts array<array<map<string, string>>>, malformed string"
    is_fully_parsed = """it.malformed IS NULL AND size(it.parts) = 2
        AND map_contains_key(get(get(it.parts, 1), 0), 'end')"""
    parsed = _null_unless(
        f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})", is_fully_parsed
    )
    return f"get({parsed}.parts, 0)"


def _cast_token_maps(token_maps: str) -> str:
    """Build SQL that casts token maps to event structs; null if any token has the wrong type."""
    known_keys = ", ".join(f"'{_STRING_MARKER}{name}'" for name in EVENT_FIELDS)
    lower_key = f"if(k IN ({known_keys}), k, translate(k, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"
    reversed_entries = f"reverse(transform(map_keys(o), k -> {lower_key})) AS names, reverse(map_values(o)) AS tokens"
    field_tokens = ", ".join(
        f"get(o.tokens, int(array_position(o.names, '{_STRING_MARKER}{name}')) - 1) AS {name}"
        for name in EVENT_FIELDS
    )
    casts = ", ".join(
        f"{_CAST_TEMPLATES[data_type].format('o.' + name)} AS {name}"
        for name, data_type in EVENT_FIELDS.items()
    )

    objects = token_maps
    for fields in (
        reversed_entries,
        field_tokens,
        f"o AS tokens, struct({casts}) AS event",
    ):
        objects = f"transform({objects}, o -> struct({fields}))"
    types_match = " AND ".join(
        f"(o.tokens.{name} IS NULL OR o.event.{name} IS NOT NULL)"
        for name in EVENT_FIELDS
    )
    return _null_unless(objects, f"forall(it, o -> {types_match})") + ".event"


def decode_events(df: DataFrame, column: str, is_batch: str = "false") -> DataFrame:
    """Decode the JSON in ``column`` into an ``events`` array, which is null if any part fails to decode.

    Where the SQL predicate ``is_batch`` is true, the payload must be a JSON array of events or null; otherwise
    it must be exactly one event. Missing fields are null.
    """
    json_array = f"if({is_batch}, if({column} RLIKE r'{_JSON_NULL_PATTERN}', '[]', {column}), '[' || {column} || ']')"
    events = f"coalesce({_parse_events_fast_path(json_array)}, {_cast_token_maps(_parse_token_maps(json_array))})"
    validated_events = _null_unless(events, f"({is_batch}) OR size(it) = 1")
    # Unlike a projection, a generator is not inlined into every filter and column that references it.
    return df.withColumn("events", expr(f"explode_outer(array({validated_events}))"))


def field_or_default(name: str, prefix: str = "") -> str:
    """Build SQL for an event field, replacing null with the field's default if it has one."""
    return (
        f"coalesce({prefix}{name}, {EVENT_DEFAULTS[name]!r})"
        if name in EVENT_DEFAULTS
        else prefix + name
    )


def encode_event() -> Column:
    """Encode the row's 21 event columns in the JSON wire format.

    Missing strings, counters and flags are written as defaults; empty optional strings and other nulls are omitted.
    """
    fields = ", ".join(
        (
            f"nullif({name}, '') AS {name}"
            if name in OPTIONAL_TEXT
            else f"{field_or_default(name)} AS {name}"
        )
        for name in EVENT_FIELDS
    )
    return to_json(
        expr(f"struct({fields})"), {"ignoreNullFields": "true", **RFC_3339_OPTIONS}
    )


def message_key() -> Column:
    """Return the call id, or a new UUID if it is null or empty."""
    return expr("if(call_id != '', call_id, uuid())")
