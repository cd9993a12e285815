"""Round-trip-safe XML serialization and parsing of external XML documents."""

from __future__ import annotations

import re
from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Characters that XML 1.0 forbids even when escaped. The pattern works in both Java and Python.
INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
# Also escape line breaks, so parsers don't normalize CR to LF and each entry stays on one line.
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}
WHITESPACE = " \t\r\n"
CDATA_OPEN, CDATA_CLOSE = "<![CDATA[", "]]>"


def escape_xml(name: str) -> Column:
    """Escape the named column for use as XML element content, removing invalid characters."""
    # Checking one range first excludes most characters at half the cost of the full pattern.
    content = F.regexp_replace(name, rf"[^ -\uFFFD](?<={INVALID_XML_CHARS})", "")
    for character, escape in XML_ESCAPES.items():
        content = F.replace(content, F.lit(character), F.lit(escape))
    return content


def element(name: str) -> Column:
    """Serialize the named column as an XML element, returning null for null values."""
    return F.concat(F.lit(f"<{name}>"), escape_xml(name), F.lit(f"</{name}>"))


def literal_element(name: str, value: str) -> str:
    """Serialize a Python string as an XML element."""
    content = re.sub(INVALID_XML_CHARS, "", value).translate(str.maketrans(XML_ESCAPES))
    return f"<{name}>{content}</{name}>"


def strip_white_space(column: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(column, F.lit(WHITESPACE))


def remove_whitespace_and_control_chars(column: Column) -> Column:
    """Remove whitespace and control characters, which feeds alter. Null is treated as empty."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x00- \uFFFE\uFFFF]+", "")


def unwrap_cdata(column: Column) -> Column:
    """Strip enclosing CDATA markers left in the text because the publisher escaped them."""
    is_wrapped = column.startswith(CDATA_OPEN) & column.endswith(CDATA_CLOSE)
    inner_length = F.length(column) - len(CDATA_OPEN + CDATA_CLOSE)
    return F.when(
        is_wrapped, F.substring(column, len(CDATA_OPEN) + 1, inner_length)
    ).otherwise(column)


def parse_xml_document(
    body: Column,
    header_fields: Sequence[str],
    item_tag: str,
    item_fields: Sequence[str],
) -> Column:
    """Parse a column of XML documents into structs, returning null for malformed documents.

    Each struct contains the `root` tag, the header fields and `items`, with one struct per
    `item_tag` element directly under the root. Each field holds the full text of the first child
    with that name, or null if there is none.

    Spark's `from_xml` accepts some malformed documents and `xpath` fails the job on them, so
    parsing runs in a Python Arrow UDF. External entities are never loaded, and a document that
    uses one is treated as malformed.
    """
    item_type = pa.struct([(name, pa.string()) for name in item_fields])
    header_schema = [(name, pa.string()) for name in ("root", *header_fields)]
    document_type = pa.struct([*header_schema, ("items", pa.list_(item_type))])

    def extract_fields(
        parent: ElementTree.Element, names: Sequence[str]
    ) -> tuple[str | None, ...]:
        children = map(parent.find, names)
        return tuple(
            None if child is None else "".join(child.itertext()) for child in children
        )

    def parse(document: str | None) -> tuple | None:
        try:
            root = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return None
        items = [extract_fields(item, item_fields) for item in root.findall(item_tag)]
        return (root.tag, *extract_fields(root, header_fields), items)

    @F.arrow_udf(from_arrow_type(document_type))
    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse(document.as_py()) for document in documents], document_type
        )

    # Mark the UDF nondeterministic so Spark doesn't re-parse documents for each downstream filter.
    return parse_batch.asNondeterministic()(F.try_validate_utf8(body))
