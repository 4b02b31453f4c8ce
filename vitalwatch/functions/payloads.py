"""Column functions over raw message payloads (UTF-8 JSON bytes).

All of them are built-in Spark expressions, so they run inside whole-stage code generation or the
JSON reader, never in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reasons a payload is not a readable JSON object, in the order they are tested.
NULL_PAYLOAD, EMPTY, BAD_UTF8, BAD_JSON, NOT_OBJECT = (
    "null_payload",
    "empty",
    "bad_utf8",
    "bad_json",
    "not_object",
)


#: Text in single quotes isn't JSON, and neither are bare infinities.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number outside strings: everything before it (whole strings and other characters), then the number,
# which a separator or the end follows. Each match starts where the last one ended, so none begins inside a
# string, and no repeat can be retried, so long texts take neither stack nor time.
_TOKEN = r"(?:-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|NaN)(?=\s*+(?:[,\]}]|$))"
_NUMBER = rf'\G((?:[^"N0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!{_TOKEN})[N0-9-])*+)({_TOKEN})'

#: Key of the object that follows the text in ``marked_list``.
END = "timestamp"


def decode_payload(payload: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD and a null payload stays null."""
    return F.make_valid_utf8(payload.cast("string"))


def text_mark(text: Column) -> Column:
    """A hash of the text: no text can hold its own, so it tells what was added to it."""
    return F.md5(text.cast("binary"))


def marked_list(text: Column, mark: Column) -> Column:
    """The text as the first element of a JSON array, its numbers as marked strings, with an end object.

    Numbers so keep their digits as written, and bare NaN needs no lenient reader. The reader stops at a
    closing bracket and ignores what follows; only if it meets the end object was all of the text one value.
    """
    numbers = F.regexp_replace(text, F.lit(_NUMBER), F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, F.lit('"')))
    return F.concat(F.lit("["), numbers, F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))


def as_written(value: Column, mark: Column) -> Column:
    """A value read from ``marked_list`` with the marks of its numbers taken off."""
    bare = F.replace(F.replace(value, F.concat(F.lit('"'), mark), F.lit("")), F.concat(mark, F.lit('"')), F.lit(""))
    return F.when(F.contains(value, mark), F.replace(bare, mark, F.lit(""))).otherwise(value)


def parsed_with(text: Column, schema: T.DataType | str, read: Callable[[Column, Column], Column]) -> Column:
    """``read(values, mark)`` of the text parsed as a ``marked_list`` of ``schema``, which is parsed once."""
    texts = F.array(F.struct(text.alias("text"), text_mark(text).alias("mark")))
    parse = lambda t: F.struct(F.from_json(marked_list(t["text"], t["mark"]), schema, STRICT).alias("values"), t["mark"].alias("mark"))
    return F.get(F.transform(F.transform(texts, parse), lambda p: read(p["values"], p["mark"])), F.lit(0))


def is_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value; bare NaN counts as a number."""
    end = lambda mark: F.concat(F.lit(f'{{"{END}":"'), mark, F.lit('"}'))
    whole = parsed_with(text, "array<string>", lambda values, mark: (F.size(values) == 2) & (F.get(values, F.lit(1)) == end(mark)))
    return F.coalesce(whole, F.lit(False))


def _last_of_each_key(fields: Column) -> Column:
    """The map with one value for each key, the last, as readers with a fixed schema take it."""
    keys = F.map_keys(fields)
    later = lambda i: F.slice(keys, i + 2, F.size(keys))
    last = F.filter(F.map_entries(fields), lambda entry, i: ~F.array_contains(later(i), entry["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(fields)


def json_object(text: Column) -> Column:
    """The fields of a text that is exactly one JSON object (bare NaN allowed), else null.

    Strings are unquoted and unescaped; any other value is its JSON text, numbers as written and nested
    objects and arrays without spaces between their parts. A JSON null maps to null; of a repeated key the last value counts.
    """
    def fields(values: Column, mark: Column) -> Column:
        whole = (F.size(values) == 2) & (F.try_element_at(F.get(values, F.lit(1)), F.lit(END)) == mark)
        one = F.when(whole, F.get(values, F.lit(0)))
        return _last_of_each_key(F.transform_values(one, lambda _key, value: as_written(value, mark)))

    return parsed_with(text, "array<map<string,string>>", fields)


def payload_problem(payload: Column) -> Column:
    """The first reason the payload is not a readable JSON object, or null when it is one."""
    text = decode_payload(payload)
    return (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(F.length(payload) == 0, F.lit(EMPTY))
        .when(~F.is_valid_utf8(payload.cast("string")), F.lit(BAD_UTF8))
        .when(~is_json_value(text), F.lit(BAD_JSON))
        .when(~text.rlike(r"^\s*\{"), F.lit(NOT_OBJECT))
    )


def field_names(fields: Column) -> Column:
    """Distinct top-level keys in ascending code-point order."""
    return F.sort_array(F.map_keys(fields))
