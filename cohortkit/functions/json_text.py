"""JSON helpers that preserve the original text of numeric literals.

Spark's JSON functions turn `2.0` into `2` or cannot distinguish it from `"2.0"`. A parameter's type
changes its meaning, so parsing requires one Python UDF pass. Serialization needs no UDF.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MEMBER_FIELDS = ("group", "name", "kind", "text")


class _Integer(str):
    """The raw text of a JSON number with no decimal point or exponent."""


class _Float(str):
    """The raw text of a JSON number with a decimal point or exponent."""


_KINDS = {
    _Integer: "integer",
    _Float: "float",
    str: "string",
    list: "list",
    type(None): "null",
}


def single_line_json_object(text: Column) -> Column:
    """Return `text` with line breaks removed if it is a valid JSON object, otherwise null.

    Spark's parser ignores trailing content after a complete value. To reject it, the text is parsed wrapped in
    an array and again wrapped in an object, since no trailing content can close both.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_array = F.from_json(
        F.concat(F.lit('{"value":['), text, F.lit("]}")),
        "value array<struct<>>",
        strict_options,
    )
    parsed_object = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")), "value struct<>", strict_options
    )
    return F.when(
        (F.array_size(parsed_array["value"]) == 1) & parsed_object["value"].isNotNull(),
        F.translate(text, "\r\n", ""),
    )


def grouped_members(text: Column, section: str) -> Column:
    """Flatten {section: {group: {name: value}}} into an array of (group, name, kind, text) structs.

    The `text` field holds strings unquoted and other values as compact JSON. Duplicate keys keep the last value.
    """
    arrow_type = pa.list_(pa.struct([(field, pa.string()) for field in _MEMBER_FIELDS]))

    @F.arrow_udf("array<struct<group string, name string, kind string, text string>>")
    def members(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_parse_members(document, section))
                for document in documents.to_pylist()
            ],
            arrow_type,
        )

    return members(text)


def to_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _escape_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode("utf-8", "backslashreplace").decode("utf-8")


def _to_compact_json(value: object) -> str:
    if isinstance(value, (_Integer, _Float)):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    return _escape_surrogates(json.dumps(value, ensure_ascii=False))


def _parse_members(document: str, section: str) -> Iterator[tuple[str, str, str, str]]:
    for group, members in json.loads(document, parse_int=_Integer, parse_float=_Float)[
        section
    ].items():
        for name, value in members.items():
            kind = _KINDS.get(type(value), "other")
            yield group, _escape_surrogates(name), kind, (
                _escape_surrogates(value)
                if kind == "string"
                else _to_compact_json(value)
            )
