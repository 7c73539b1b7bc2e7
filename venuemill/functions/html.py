"""``from_html``: like ``from_json``, but for malformed HTML that Spark's XML functions reject.

An extractor composed from ``record``, ``first``, ``find_all``, ``attribute`` and ``TEXT`` defines which elements to
extract. Only the extraction runs in Python, on Arrow batches. Downstream column expressions interpret the values.

Tag and attribute names are case-insensitive, entities are decoded, and comments, scripts and styles are skipped.
An unclosed element is closed at the end of its parent or of the page.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the rest of a tag up to its closing ``>``, ignoring any ``>`` inside a quoted value.
_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+"""
# Matches all markup, but captures only regular tags. The last alternative matches markup truncated at the end of input.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:(/[a-z0-9]++|(?!(?:script|style)(?=[\s>]){_TAG_BODY_PATTERN}(?<!/)>)/?[a-z]{_TAG_BODY_PATTERN})>
           |!--.*?(?:-->|\Z)
           |script.*?(?:</script\s*>|\Z)
           |style.*?(?:</style\s*>|\Z)
           |[!?/][^>]*+>
           |[!?/a-z].*)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)
# Decimal entities too long for a code point. Python raises an error when parsing integers with thousands of digits.
_LONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")
# The HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Results are several times larger as Python objects than in Arrow, so they are flushed after this many bytes of HTML.
_CHUNK_BYTES = 2**20


class Tag:
    """Selects elements by tag name, any of the given classes, and exact or substring attribute matches."""

    def __init__(
        self,
        name: str,
        *classes: str,
        equal: dict | None = None,
        containing: dict | None = None,
    ):
        self.name, self.classes = name, frozenset(classes)
        self.equal = equal or {}
        self.containing = containing or {}

    def accepts(self, attributes: dict[str, str]) -> bool:
        if self.classes and self.classes.isdisjoint(
            attributes.get("class", "").split()
        ):
            return False
        return self.equal.items() <= attributes.items() and all(
            name in attributes and substring in attributes[name]
            for name, substring in self.containing.items()
        )


def _decode_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value only if it is complete, so that ``&region=`` in a URL is preserved."""
    return unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]


def _parse_tag(
    tags: Sequence[Tag], source: str | None
) -> tuple[str, int, Sequence[Tag], dict[str, str]]:
    """Parse a tag into its name, nesting depth change, matching selectors and attributes."""
    if source is None:
        return "", 0, (), {}
    name_match = _TAG_NAME_PATTERN.match(source)
    name = name_match[1].lower()
    if source[0] == "/":
        return name, -1, (), {}
    attributes, unquoted = {}, ""
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        source, name_match.end()
    ):
        value = double_quoted or single_quoted or unquoted
        attributes[key.lower()] = (
            _ENTITY_PATTERN.sub(_decode_entity, value) if "&" in value else value
        )
    is_self_closing = name in _VOID_ELEMENTS or (
        source[-1] == "/" and not (unquoted and source.endswith(unquoted))
    )
    matched_selectors = [
        tag for tag in tags if tag.name == name and tag.accepts(attributes)
    ]
    return name, 0 if is_self_closing else 1, matched_selectors, attributes


class _Page:
    """A page tokenized into tags and the text between them. An element is identified by the index of its start tag."""

    ROOT = -1

    def __init__(self, html: str, parse_tag: Callable, fault: str | None):
        self.fault = fault
        tokens = _MARKUP_PATTERN.split(_LONG_ENTITY_PATTERN.sub(r"&#\1", html))
        self.texts = tokens[0::2]
        self.tags = list(map(parse_tag, tokens[1::2]))
        self.ends = ends = list(range(len(self.tags) + 1))
        self.found = matches_by_selector = defaultdict(list)
        open_elements, open_counts = [], defaultdict(int)
        for index, (name, depth_change, matched_selectors, _) in enumerate(self.tags):
            if depth_change > 0:
                open_elements.append((index, name))
                open_counts[name] += 1
            elif depth_change and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    element, closed_name = open_elements.pop()
                    open_counts[closed_name] -= 1
                    ends[element] = index
            if matched_selectors:
                for tag in matched_selectors:
                    matches_by_selector[tag].append(index)
        for element, _ in open_elements:
            ends[element] = len(self.tags)

    def descendants(self, element: int, tag: Tag) -> list[int]:
        matches = self.found[tag]
        return matches[
            bisect_right(matches, element) : bisect_left(matches, self.ends[element])
        ]

    def text(self, element: int) -> str:
        return "".join(map(unescape, self.texts[element + 1 : self.ends[element] + 1]))


class Extractor(NamedTuple):
    """Defines a value to extract from an element: its Spark type, required selectors and reader function."""

    data_type: DataType
    tags: tuple[Tag, ...]
    read: Callable[[_Page, int], object]


def _extract_text_blocks(page: _Page, _: int) -> list[tuple[list[int], str, str]]:
    """Return the lineage (ancestor and own indexes), path and text of each outermost element with direct text.

    A path segment is a tag name plus its first class. Table cells often have no class, so they also get a column number.
    """
    lineages = {}
    lineage = []
    column_suffixes = {}
    cell_counts = defaultdict(int)
    for index, text_after in enumerate(page.texts[1:]):
        while lineage and page.ends[lineage[-1]] <= index:
            lineage.pop()
        if page.ends[index] > index:
            if lineage and page.tags[index][0] == "td":
                cell_counts[lineage[-1]] += 1
                column_suffixes[index] = f":{cell_counts[lineage[-1]]}"
            lineage.append(index)
        if lineage and text_after.strip():
            lineages.setdefault(lineage[-1], list(lineage))

    def format_segment(element: int) -> str:
        name, _, _, attributes = page.tags[element]
        return ".".join(
            [name, *attributes.get("class", "").split()[:1]]
        ) + column_suffixes.get(element, "")

    outermost = (
        lineage
        for lineage in sorted(lineages.values())
        if lineages.keys().isdisjoint(lineage[:-1])
    )
    return [
        (lineage, " > ".join(map(format_segment, lineage)), page.text(lineage[-1]))
        for lineage in outermost
    ]


TEXT = Extractor(StringType(), (), _Page.text)
# The error that caused the page to be truncated, or null if the whole page was parsed.
PARSE_ERROR = Extractor(StringType(), (), lambda page, _: page.fault)
# All text blocks and their element paths, for pages with an unknown layout.
TEXT_BLOCKS = Extractor(
    ArrayType(
        StructType()
        .add("lineage", ArrayType(IntegerType()))
        .add("path", "string")
        .add("text", "string")
    ),
    (),
    _extract_text_blocks,
)


def attribute(name: str) -> Extractor:
    """Extract an attribute's value, or null if it is absent."""
    return Extractor(
        StringType(), (), lambda page, element: page.tags[element][3].get(name)
    )


def record(**fields: Extractor) -> Extractor:
    """Apply several extractors to the same element and combine the results into a struct."""
    readers = [field.read for field in fields.values()]
    return Extractor(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        tuple(tag for field in fields.values() for tag in field.tags),
        lambda page, element: tuple([read(page, element) for read in readers]),
    )


def first(tag: Tag, extractor: Extractor) -> Extractor:
    """Apply ``extractor`` to the first descendant matching ``tag``. The result is null if there is no match."""
    read_element = extractor.read

    def read_first(page: _Page, element: int) -> object:
        matches = page.found[tag]
        index = bisect_right(matches, element)
        return (
            read_element(page, matches[index])
            if index < len(matches) and matches[index] < page.ends[element]
            else None
        )

    return Extractor(extractor.data_type, (tag, *extractor.tags), read_first)


def find_all(tag: Tag, extractor: Extractor) -> Extractor:
    """Apply ``extractor`` to every descendant matching ``tag``, producing an array in document order."""
    read_element = extractor.read
    return Extractor(
        ArrayType(extractor.data_type),
        (tag, *extractor.tags),
        lambda page, element: [
            read_element(page, descendant)
            for descendant in page.descendants(element, tag)
        ],
    )


def null_if_present(tag: Tag, extractor: Extractor) -> Extractor:
    """Apply ``extractor`` unless a descendant matches ``tag``, in which case the result is null."""
    read_element = extractor.read
    return Extractor(
        extractor.data_type,
        (tag, *extractor.tags),
        lambda page, element: (
            None if page.descendants(element, tag) else read_element(page, element)
        ),
    )


def _parse_page(
    html: str, read: Callable[[_Page, int], object], parse_tag: Callable
) -> object:
    parse_error = None
    while True:
        try:
            return read(_Page(html, parse_tag, parse_error), _Page.ROOT)
        except Exception as error:
            if not html:
                raise
            html, parse_error = (
                html[: len(html) * 3 // 4],
                parse_error or f"{type(error).__name__}: {error}",
            )


def _chunk_batch(batch: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into consecutive chunks of whole pages, ending each chunk once it reaches ``_CHUNK_BYTES``."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch).to_pylist(), 1):
        size += length or 0
        if size >= _CHUNK_BYTES or end == len(batch):
            yield batch[start:end]
            start, size = end, 0


def from_html(html: Column, extractor: Extractor) -> Column:
    """Parse each page and apply ``extractor``. Null HTML is treated as an empty page.

    A malformed page never fails the job: it is truncated until it parses, and ``PARSE_ERROR`` reports the error.
    """
    arrow_type = to_arrow_type(extractor.data_type)
    tags = tuple(dict.fromkeys(extractor.tags))
    read = extractor.read

    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache parsed tags, since pages from the same site repeat most of them verbatim.
        parse_tag = lru_cache(maxsize=4096)(partial(_parse_tag, tags))
        for batch in batches:
            for chunk in _chunk_batch(batch):
                pages = (
                    (value.as_py() or b"").decode(errors="replace") for value in chunk
                )
                yield pa.array(
                    [_parse_page(page, read, parse_tag) for page in pages], arrow_type
                )

    # Marking the UDF nondeterministic stops the optimizer from copying it into filters and parsing each page twice.
    return arrow_udf(parse_pages, extractor.data_type).asNondeterministic()(
        html.cast("binary")
    )
