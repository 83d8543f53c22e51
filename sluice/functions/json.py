"""Strict JSON parsing for documents of any size and nesting depth.

``from_json`` cannot distinguish a missing key from a null, or a number from a string, and it
ignores trailing content after the first value, so documents are parsed as VARIANT instead. VARIANT
rejects some valid JSON, such as very long strings, deep nesting or duplicate keys, so any document
it rejects falls back to Python's parser.
"""

import json
import re
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_type

from sluice.functions.columns import ColumnOrName, as_column, evaluate_once

# A variant is encoded as a one-character type tag, followed by its string value if it has one.
STRING, INTEGER, NULL, OTHER = "sino"

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def parse_json_columns(df: DataFrame, **schemas: str) -> DataFrame:
    """Replace JSON string columns with values of the given DDL types, parsing each string once.

    A string that is not exactly one well-formed JSON value becomes null, as does any nested value
    that does not match its schema. Keys must match exactly, and duplicate keys use the last value.
    A ``variant`` field accepts any value and is read with ``json_type`` and ``json_scalar``; it is
    null only if its key is missing.
    """
    # The parser stops after one value. To detect trailing content, parse ``[text, hash of text]``
    # and check that the sentinel hash is the second element.
    wrapped, shredded, results = {}, {}, {}
    for name, ddl in schemas.items():
        pair_col = f"_{name}_pair"
        native_col = f"_{name}_value"
        sentinel = F.xxhash64(name)
        wrapped_json = F.concat(
            F.lit("["), name, F.lit(","), sentinel.cast("string"), F.lit("]")
        )
        wrapped[pair_col] = F.try_parse_json(wrapped_json)
        is_fully_parsed = F.try_variant_get(pair_col, "$[1]", "bigint").eqNullSafe(
            sentinel
        )
        shredded[native_col] = F.when(
            is_fully_parsed, F.try_variant_get(pair_col, "$[0]", ddl)
        )
        shredded[name] = F.when(~is_fully_parsed, F.col(name))
        dtype = DataType.fromDDL(ddl)
        results[name] = F.coalesce(
            _encode_variants(F.col(native_col), dtype), _second_opinion(name, dtype)
        )
    parsed_df = evaluate_once(df.withColumns(wrapped), **shredded)
    return evaluate_once(parsed_df, **results).select(df.columns)


def json_type(value: ColumnOrName) -> Column:
    """Return the type tag: ``STRING``, ``INTEGER`` (up to 64 bits), ``NULL`` or ``OTHER``."""
    return as_column(value).substr(1, 1)


def json_scalar(value: ColumnOrName) -> Column:
    """Return the text of an encoded string or integer, or an empty string for other types."""
    return F.substr(value, F.lit(2))


def json_string(value: ColumnOrName) -> Column:
    """Return the text of an encoded value if it is a JSON string, otherwise null."""
    return F.when(json_type(value) == STRING, json_scalar(value))


def iter_object_members(text: str) -> Iterator[tuple[str, object, str]]:
    """Yield the key, parsed value and raw value text of each member of a JSON object.

    Raises ``ValueError`` if the text is not exactly one object.
    """
    decoder = _StrictDecoder()
    pos = _consume_delimiter(text, "{", 0)
    separator = ""
    while not text.startswith("}", _consume_delimiter(text, "", pos)):
        key, start = decoder.key(text, _consume_delimiter(text, separator, pos))
        value, pos = decoder.raw_decode(text, start)
        yield key, value, text[start:pos]
        separator = ","
    if _consume_delimiter(text, "}", pos) < len(text):
        raise ValueError(f"Text follows the object at {pos}")


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which UTF-8 cannot encode, with ``?`` to match Spark."""
    return _LONE_SURROGATE.sub("?", text)


class _StrictDecoder(json.JSONDecoder):
    """JSON decoder that rejects ``NaN`` and ``Infinity`` and has no digit or nesting limits."""

    def __init__(self):
        super().__init__(parse_int=Decimal, parse_constant=self._refuse)

    def raw_decode(self, text: str, idx: int = 0) -> tuple[object, int]:
        try:
            return super().raw_decode(text, idx)
        except RecursionError:
            return self._decode_with_stack(text, idx)

    def key(self, text: str, pos: int) -> tuple[str, int]:
        """Parse an object key and return it with the start position of its value."""
        if not text.startswith('"', pos):
            raise ValueError(f"Expected a key at {pos}")
        key, pos = self.raw_decode(text, pos)
        return key, _consume_delimiter(text, ":", pos)

    def _decode_with_stack(self, text: str, pos: int) -> tuple[object, int]:
        stack, key = [[]], None
        while True:
            parent, separator = stack[-1], ""
            if text.startswith(("[", "{"), pos):
                value = [] if text[pos] == "[" else {}
                pos = pos + 1
                stack.append(value)
            else:
                (value, pos), separator = self.raw_decode(text, pos), ","
            if isinstance(parent, list):
                parent.append(value)
            else:
                parent[key] = value
            while len(stack) > 1:
                closing_bracket = "]" if isinstance(stack[-1], list) else "}"
                if not text.startswith(
                    closing_bracket, pos := _consume_delimiter(text, "", pos)
                ):
                    break
                stack.pop()
                pos, separator = pos + 1, ","
            else:
                return stack[0][0], pos
            pos = _consume_delimiter(text, separator, pos)
            if closing_bracket == "}":
                key, pos = self.key(text, pos)

    @staticmethod
    def _refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")


def _consume_delimiter(text: str, delimiter: str, pos: int) -> int:
    """Skip an expected delimiter and its surrounding whitespace, and return the next position."""
    pos = _WHITESPACE.match(text, pos).end()
    if not text.startswith(delimiter, pos):
        raise ValueError(f"Expected {delimiter} at {pos}")
    return _WHITESPACE.match(text, pos + len(delimiter)).end()


def _iter_compact_json(value: object) -> Iterator[str]:
    """Serialize a value of any nesting depth as chunks of compact JSON with sorted keys."""
    stack = [(iter([("", value)]), "")]
    while stack:
        items, closing_bracket = stack[-1]
        prefix, item = next(items, (None, None))
        if prefix is None:
            stack.pop()
            yield closing_bracket
        elif isinstance(item, list):
            stack.append((iter([("," * bool(i), v) for i, v in enumerate(item)]), "]"))
            yield prefix + "["
        elif isinstance(item, dict):
            keys = enumerate(sorted(item))
            members = [
                ("," * bool(i) + f"{json.dumps(key)}:", item[key]) for i, key in keys
            ]
            stack.append((iter(members), "}"))
            yield prefix + "{"
        else:
            yield prefix + json.dumps(item, default=int)


def _encode_variants(value: Column, dtype: DataType) -> Column:
    """Recursively encode each variant in a value as a type tag followed by its text."""
    match dtype:
        case VariantType():
            schema = F.schema_of_variant(value)
            return (
                F.when(
                    schema == "STRING", F.concat(F.lit(STRING), value.cast("string"))
                )
                .when(
                    schema == "BIGINT", F.concat(F.lit(INTEGER), value.cast("string"))
                )
                .when(schema == "VOID", NULL)
                .when(value.isNotNull(), OTHER)
            )
        case StructType():
            fields = (
                _encode_variants(value[field.name], field.dataType).alias(field.name)
                for field in dtype
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: _encode_variants(item, dtype.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, item: _encode_variants(item, dtype.valueType)
            )
    return value


def _second_opinion(json_col: str, dtype: DataType) -> Column:
    encoded_type = DataType.fromDDL(
        re.sub(r"\bvariant\b(?!:)", "string", dtype.simpleString())
    )
    arrow_type = to_arrow_type(encoded_type)

    def parse(document: str | None) -> object:
        try:
            return (
                None
                if document is None
                else _encode_parsed_value(_StrictDecoder().decode(document), dtype)
            )
        except ValueError:
            return None

    @F.arrow_udf(encoded_type)
    def parse_json_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse(document) for document in documents.to_pylist()], arrow_type
        )

    return parse_json_batch(json_col)


def _encode_parsed_value(value: object, dtype: DataType) -> object:
    """Encode a value parsed in Python to match the output of ``_encode_variants``."""
    match dtype, value:
        case VariantType(), str():
            return STRING + replace_lone_surrogates(value)
        case VariantType(), Decimal() if -(2**63) <= value < 2**63:
            return f"{INTEGER}{int(value)}"
        case VariantType(), _:
            return NULL if value is None else OTHER
        case StructType(), dict():
            return {
                f.name: _encode_parsed_value(value[f.name], f.dataType)
                for f in dtype
                if f.name in value
            }
        case ArrayType(), list():
            return [_encode_parsed_value(item, dtype.elementType) for item in value]
        case MapType(), dict():
            return {
                replace_lone_surrogates(key): _encode_parsed_value(
                    item, dtype.valueType
                )
                for key, item in value.items()
            }
        case StringType(), str():
            return replace_lone_surrogates(value)
        case StringType(), _ if value is not None:
            return "".join(_iter_compact_json(value))
    return None
