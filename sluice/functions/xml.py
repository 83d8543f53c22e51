"""Strict XML parsing in the JVM, with a Python fallback for documents Spark may misparse.

Spark's ``xpath`` functions fail the whole job on one malformed document, and ``from_xml`` ignores
case, namespaces and trailing content after the root. The native result is therefore used only if
the document's tags are simple, its namespace prefixes are bound as expected, and ``from_xml``
consumes it entirely. Only the remaining documents are sent to Python, whose result is final.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from sluice.functions.columns import any_of, evaluate_once, let, struct_of
from sluice.functions.text import render_template
from sluice.schemas import STRING, record

_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "#corrupt",
}
_STRING_ARRAY = ArrayType(STRING)
_SENTINEL = "sluice-seal"
# The only characters that XML forbids but Spark's parser accepts.
_NONCHARACTERS = "\ufffe\uffff"
_DECLARATION = r'<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")? ?\?>'


def with_leading_text(df: DataFrame, xml: str, child_tag: str, name: str) -> DataFrame:
    """Add a column with the leading text of the root's first direct ``child_tag`` element.

    The value is empty if there is no such element or text, and null for a null or malformed
    document.
    """
    text = F.coalesce(F.get(F.col("_root")[child_tag], 0), F.lit(""))
    # ``from_xml`` leaves nested tags in the text. XPath does not, but it drops text next to CDATA.
    leading_text = F.xpath(
        xml, F.lit(f"/*/{child_tag}[1]/text()[not(preceding-sibling::*)]")
    )
    native_value = F.when(~text.contains("<"), text).when(
        ~F.col(xml).contains("<![CDATA["), F.array_join(leading_text, "")
    )
    parsed_df = _with_parsed_root(df, xml, record(**{child_tag: _STRING_ARRAY}), {})
    return _with_python_fallback(
        parsed_df, xml, name, native_value, lambda root: root.findtext(child_tag, "")
    )


def with_rdf_nodes(
    df: DataFrame,
    xml: str,
    namespaces: Mapping[str, str],
    type_uri: str,
    fields: Mapping[str, str],
    name: str,
) -> DataFrame:
    """Add a column of top-level ``rdf:Description`` nodes whose first ``rdf:type`` is ``type_uri``.

    ``fields`` maps each output field to the ``prefix:name`` of the child element with its text.
    ``namespaces`` maps those prefixes and ``rdf`` to URIs; documents may use different prefixes.
    The result is an array of structs in document order, or null for a malformed document.
    """
    type_schema = ArrayType(record(**{"@rdf:resource": STRING}))
    node_schema = record(
        **{"rdf:type": type_schema}, **dict.fromkeys(fields.values(), _STRING_ARRAY)
    )
    parsed_df = _with_parsed_root(
        df, xml, record(**{"rdf:Description": ArrayType(node_schema)}), namespaces
    )

    def matches_type(node: Column) -> Column:
        return F.get(node["rdf:type"], 0)["@rdf:resource"] == type_uri

    def extract_fields(node: Column) -> Column:
        texts = {field: F.get(node[tag], 0) for field, tag in fields.items()}
        return struct_of(
            **{field: F.coalesce(text, F.lit("")) for field, text in texts.items()}
        )

    def has_nested_tags(node: Column) -> Column:
        return any_of(node[field].contains("<") for field in fields)

    def extract_nodes(root: ElementTree.Element) -> list[tuple]:
        return [
            tuple(node.findtext(tag, "", namespaces) for tag in fields.values())
            for node in root.findall("rdf:Description", namespaces)
            if (type_element := node.find("rdf:type", namespaces)) is not None
            and type_element.get(f"{{{namespaces['rdf']}}}resource") == type_uri
        ]

    descriptions = F.coalesce(F.col("_root")["rdf:Description"], F.array())
    nodes = F.transform(F.filter(descriptions, matches_type), extract_fields)
    native_value = let(
        nodes, lambda nodes: F.when(~F.exists(nodes, has_nested_tags), nodes)
    )
    return _with_python_fallback(parsed_df, xml, name, native_value, extract_nodes)


def _with_parsed_root(
    df: DataFrame, xml: str, root_schema: StructType, namespaces: Mapping
) -> DataFrame:
    """Parse documents into ``_root`` with the given schema; ``_is_ordinary`` flags reliable rows."""
    # Insert a sentinel hash just before the last closing tag. If it parses as a child of the root,
    # that tag closes the root and the document has no trailing content.
    text = F.col(xml)
    sentinel = F.xxhash64(xml).cast(STRING)
    last_tag = F.substring_index(text, "</", -1)
    head = F.left(text, F.length(text) - F.length(last_tag) - len("</"))
    is_simple = (
        last_tag.rlike(r"\A[^<>]*>[ \t\r\n]*\z")
        & ~any_of(map(text.contains, _NONCHARACTERS))
        & text.rlike(
            _simple_document_pattern(_iter_field_names(root_schema), namespaces)
        )
    )
    template = f"{{head}}<{_SENTINEL}>{{seal}}</{_SENTINEL}></{{last_tag}}"
    marked_xml = F.when(
        is_simple,
        render_template(template, head=head, seal=sentinel, last_tag=last_tag),
    )
    schema = record(root_schema, **{_SENTINEL: STRING, "#corrupt": STRING})
    parsed_df = evaluate_once(df, _root=F.from_xml(marked_xml, schema, _OPTIONS))
    root = F.col("_root")
    return parsed_df.withColumn(
        "_is_ordinary", (root[_SENTINEL] == sentinel) & root["#corrupt"].isNull()
    )


def _simple_document_pattern(
    field_names: Iterable[str], namespaces: Mapping[str, str]
) -> str:
    """Build a regex matching documents that are safe to parse ignoring case and namespaces.

    Matching documents have short ASCII names, contain no case variants of ``field_names``, and use
    only the given prefixes, which the root must bind to the given URIs.
    """
    known_names = "|".join(map(re.escape, field_names))
    space = r"[ \t\r\n]"
    prefix = "".join(f"{re.escape(prefix)}:|" for prefix in namespaces)
    name = rf"(?:(?={known_names})|(?!(?i:xml|{known_names})))(?:{prefix})[A-Za-z_][\w.-]{{0,200}}+"
    value = "|".join(f"""{quote}[^{quote}"<>]*+{quote}""" for quote in "\"'")
    bindings = [
        re.escape(f'xmlns:{prefix}="{uri}"') for prefix, uri in namespaces.items()
    ]
    attribute = "|".join([*bindings, f"{name}=(?:{value})"])
    markup = rf"/{name}>|{name}(?:{space}++(?:{attribute})){{0,100}}+{space}*+/?>|!--|!\[CDATA\["
    root = "".join(f"(?=[^>]*{space}{binding})" for binding in bindings)
    return rf"\A(?:{_DECLARATION})?+{space}*+(?=<\w){root}(?:[^<]++|<(?:{markup}))*+\z"


def _iter_field_names(dtype: DataType) -> Iterator[str]:
    if isinstance(dtype, ArrayType):
        yield from _iter_field_names(dtype.elementType)
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from (
                field.name.removeprefix("@"),
                *_iter_field_names(field.dataType),
            )


def _with_python_fallback(
    parsed_df: DataFrame,
    xml: str,
    name: str,
    native_value: Column,
    extract: Callable[[ElementTree.Element], object],
) -> DataFrame:
    """Add ``native_value`` where it is reliable and non-null, else run ``extract`` in Python."""
    native_df = evaluate_once(
        parsed_df, _value=F.when(F.col("_is_ordinary"), native_value)
    )
    native_df = native_df.withColumn(
        "_doubtful", F.when(F.isnull("_value"), F.col(xml))
    )
    fallback_value = _second_opinion(
        "_doubtful", native_df.schema["_value"].dataType, extract
    )
    result_df = evaluate_once(native_df, **{name: F.coalesce("_value", fallback_value)})
    return result_df.drop("_root", "_is_ordinary", "_value", "_doubtful")


def _second_opinion(
    xml: str, kind: DataType, extract: Callable[[ElementTree.Element], object]
) -> Column:
    arrow_type = to_arrow_type(kind)

    def parse(document: str | None) -> object:
        try:
            return (
                None if document is None else extract(ElementTree.fromstring(document))
            )
        except (ElementTree.ParseError, ValueError):
            return None

    @F.arrow_udf(kind)
    def parse_xml_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse(document) for document in documents.to_pylist()], arrow_type
        )

    return parse_xml_batch(xml)
