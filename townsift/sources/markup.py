"""Extract records from potentially malformed HTML.

Spark's XML functions reject real-world web pages, so this step runs on Arrow batches. No DOM tree is
built: the tags in a chunk of pages form a flat array, and each element is a range within that array.

Parsing is lenient. Tag and attribute names are case-insensitive; class names are case-sensitive.
An end tag closes the nearest open element with the same name and all its descendants, and is ignored
if there is no such element. Any other open element extends to the end of the page. Comments, scripts
and styles produce no elements or text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# In HTML, void elements have no content, and the content of raw text elements is not parsed as markup.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = ("script", "style")

# Target size of each HTML chunk. Parsing uses several times the input size in memory.
CHUNK_BYTES = 1024**2

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_NAME = r"[a-z][^\s/>]*+"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
_RAW_TEXT = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</{name}(?=[\s/>])[^>]*+>?|\Z)"
    for name in RAW_TEXT_ELEMENTS
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?"
_MARKUP = re.compile(
    rf"<(?:{_RAW_TEXT}|/?{_NAME}{_ATTRIBUTES}>?|{_COMMENT})".encode(), _FLAGS
)
_TAG = re.compile(rf"<(/?)({_NAME})({_ATTRIBUTES})>", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#x?[0-9a-f]+;?|([a-z][a-z0-9]*+[;=]?))", _FLAGS)
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_NO_KIND, _START, _EMPTY, _END = range(4)
_MAX_WELL_FORMED_DEPTH = 12


@dataclass(frozen=True)
class Field:
    """A value to extract: the text or an attribute of an item's first descendant matching ``selector``.

    Without a selector, the value comes from the item itself. Selectors have the form ``tag``, ``tag|other`` or ``tag.class``.
    """

    selector: str | None = None
    attribute: str | None = None


@dataclass(frozen=True)
class Selection:
    """An extraction rule that produces one record per element matching ``item``, within the page or its first ``container``."""

    item: str
    fields: Mapping[str, Field]
    container: str | None = None
    first: int | None = None

    def __post_init__(self):
        for selector in self.selectors:
            if not re.fullmatch(r"[A-Za-z][\w|-]*(\.[^\s.]+)?", selector):
                raise ValueError(f"a selector is 'tag' or 'tag.class': {selector!r}")

    @property
    def selectors(self) -> set[str]:
        """All item, container and field selectors used by this selection."""
        return {
            self.item,
            self.container,
            *(field.selector for field in self.fields.values()),
        } - {None}

    @property
    def spark_type(self) -> ArrayType:
        """The Spark data type of the records extracted from one page."""
        return ArrayType(
            StructType([StructField(name, StringType()) for name in self.fields])
        )


def select_markup(
    pages: DataFrame, html_col: str, **selections: Selection
) -> DataFrame:
    """Replace the HTML column with one array of records per selection. Null HTML is treated as an empty page.

    Entities are decoded and whitespace is preserved. Pages are parsed in chunks of about ``CHUNK_BYTES``, so
    parser memory usage is independent of the partition size and the session's Arrow batch size.
    """

    def parse_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # A batch's columns share one buffer. Copy the passthrough columns so the result does not retain the HTML.
        passthrough = chunk.drop_columns([html_col])
        copied_cols = [pa.concat_arrays([column]) for column in passthrough.columns]
        records = read_pages(chunk[html_col], selections.values())
        return pa.RecordBatch.from_arrays(
            [*copied_cols, *records], [*passthrough.schema.names, *selections]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _release_memory()
            yield from map(parse_chunk, _split_batch(batch, html_col))
            del batch
        _release_memory()

    passthrough_fields = [field for field in pages.schema if field.name != html_col]
    selection_fields = [
        StructField(name, selection.spark_type)
        for name, selection in selections.items()
    ]
    return pages.mapInArrow(
        parse_batches, StructType(passthrough_fields + selection_fields)
    )


def read_pages(html: pa.Array, selections: Iterable[Selection]) -> list[pa.ListArray]:
    """Extract records from every page, returning one list array per selection. Runs inside a Spark task."""
    pages = _PageBatch(html)
    return [pages.records(selection) for selection in selections]


def _split_batch(batch: pa.RecordBatch, html_col: str) -> Iterator[pa.RecordBatch]:
    """Split a batch at page boundaries. Excluding its last page, each chunk has less than ``CHUNK_BYTES`` of HTML."""
    page_sizes = pc.binary_length(batch[html_col]).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(page_sizes, dtype=np.int64) - page_sizes) // CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (batch[start:stop] for start, stop in pairwise([*chunk_starts, len(batch)]))


def _release_memory() -> None:
    """Return unused Arrow memory to the OS. Otherwise a worker retains memory from earlier batches, even while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class _ParsedTag(NamedTuple):
    """The parsed form of a raw tag string (a spelling). Pages are templated, so many tags share the same string."""

    kind: int
    name: str = ""
    attributes: str = ""


class _TagIndex(NamedTuple):
    """Each tag's byte range, page index and index into ``spellings``, in document order."""

    first: np.ndarray
    last: np.ndarray
    page: np.ndarray
    spelling: np.ndarray
    spellings: list[_ParsedTag]


class _PageBatch:
    """A batch of parsed pages. Elements are identified by their start tag's index, and text nodes by the preceding tag's."""

    def __init__(self, html: pa.Array):
        # Concatenation copies the data into a contiguous buffer containing only these pages.
        html = pa.concat_arrays([html.fill_null("").cast(pa.large_string())])
        data = html.buffers()[2]
        page_ends = np.cumsum(pc.binary_length(html).to_numpy())
        self._tags = tags = _find_tags(data, page_ends)
        self._page_starts = np.searchsorted(tags.page, np.arange(len(html) + 1))

        self._names = pa.array(
            [parsed_tag.name for parsed_tag in tags.spellings], pa.string()
        )
        kinds = np.array([parsed_tag.kind for parsed_tag in tags.spellings], np.int8)
        name_ids = self._names.dictionary_encode().indices.to_numpy()
        page_name_keys = tags.page * len(name_ids) + name_ids[tags.spelling]
        self._ends = _find_element_ends(
            kinds[tags.spelling], page_name_keys, self._page_starts[tags.page + 1]
        )

        text_ends = np.minimum(
            np.append(tags.first[1:], len(data)), page_ends[tags.page]
        )
        self._with_text = np.flatnonzero(text_ends > tags.last)
        self._texts = _slice_strings(
            data, tags.last[self._with_text], text_ends[self._with_text]
        )

    def records(self, selection: Selection) -> pa.ListArray:
        low = self._page_starts[:-1]
        high = self._page_starts[1:]
        if selection.container:
            container, is_missing = _find_first_in_ranges(
                self._matching(selection.container)[0], low, high
            )
            low = container + 1
            high = np.where(is_missing, 0, self._ends[container])
        candidates, _ = self._matching(selection.item)
        offsets, item_indices = _find_all_in_ranges(
            candidates, low, high, selection.first
        )
        columns = [
            self._values(candidates[item_indices], selection.item, field)
            for field in selection.fields.values()
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(selection.fields))
        )

    def _values(self, items: np.ndarray, item_selector: str, field: Field) -> pa.Array:
        matches, attribute_values = self._matching(
            field.selector or item_selector, field.attribute
        )
        low, high = (
            (items + 1, self._ends[items]) if field.selector else (items, items + 1)
        )
        first_matches, is_missing = _find_first_in_ranges(matches, low, high)
        if field.attribute:
            return attribute_values.take(
                pa.array(self._tags.spelling[first_matches], mask=is_missing)
            )
        offsets, text_indices = _find_all_in_ranges(
            self._with_text,
            first_matches,
            np.where(is_missing, 0, self._ends[first_matches]),
        )
        text_nodes = _decode_text_array(
            self._texts.take(text_indices).cast(pa.string())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, text_nodes, mask=pa.array(is_missing)), ""
        )

    def _matching(
        self, selector: str, attribute: str | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of elements matching ``selector``, and the ``attribute`` value for each entry in ``spellings``."""
        name, _, class_name = selector.partition(".")
        parsed_tags = self._tags.spellings
        is_match = np.zeros(len(parsed_tags), bool)
        values = [None] * len(parsed_tags)
        for index in pc.indices_nonzero(
            pc.is_in(self._names, pa.array(name.lower().split("|")))
        ).to_pylist():
            kind, _, attr_text = parsed_tags[index]
            if kind != _END and (class_name in attr_text or "&" in attr_text):
                attrs = {
                    key.lower(): "".join(value)
                    for key, *value in _ATTRIBUTE.findall(attr_text)
                }
                is_match[index] = (
                    not class_name
                    or class_name in _decode_attribute(attrs.get("class", "")).split()
                )
                values[index] = attribute and _decode_attribute(
                    attrs.get(attribute.lower())
                )
        return np.flatnonzero(is_match[self._tags.spelling]), pa.array(
            values, pa.string()
        )


def _find_tags(data: pa.Buffer, page_ends: np.ndarray) -> _TagIndex:
    """Index all tags in the buffer. Each comment, script or style block counts as a single ``_NO_KIND`` tag.

    A vectorized first pass treats each span from ``<`` to the next ``>`` as a candidate tag. Only the few
    candidates that do not parse as regular tags are then rescanned against the page source.
    """
    raw = np.frombuffer(data, np.uint8)[: page_ends.max(initial=0)]
    starts = np.flatnonzero(raw == ord("<"))
    page_indices = np.searchsorted(page_ends, starts, "right")
    closing_brackets = np.append(np.flatnonzero(raw == ord(">")), len(raw))
    max_ends = np.minimum(np.append(starts[1:], len(raw)), page_ends[page_indices])
    ends = np.minimum(
        closing_brackets[np.searchsorted(closing_brackets, starts)] + 1, max_ends
    )
    candidates = _slice_strings(data, starts, ends).dictionary_encode()
    tag_codes = candidates.indices.to_numpy().copy()
    parsed_tags = list(map(_parse_tag, candidates.dictionary.to_pylist()))

    needs_rescan = np.array(
        [parsed_tag.kind == _NO_KIND for parsed_tag in parsed_tags], bool
    )[tag_codes]
    is_tag = np.ones(len(starts), bool)
    for index in np.flatnonzero(needs_rescan).tolist():
        match = is_tag[index] and _MARKUP.match(
            data, starts[index], page_ends[page_indices[index]]
        )
        if not match:
            is_tag[index] = False
        elif match.end() != ends[index]:
            is_tag[index + 1 : starts.searchsorted(match.end())] = False
            ends[index], tag_codes[index] = match.end(), len(parsed_tags)
            parsed_tags.append(_parse_tag(match[0].decode()))
    return _TagIndex(
        starts[is_tag],
        ends[is_tag],
        page_indices[is_tag],
        tag_codes[is_tag],
        parsed_tags,
    )


def _parse_tag(markup: str) -> _ParsedTag:
    match = _TAG.fullmatch(markup)
    if not match or match[2].lower() in RAW_TEXT_ELEMENTS:
        return _ParsedTag(_NO_KIND)
    name, attr_text = match[2].lower(), match[3]
    if match[1]:
        return _ParsedTag(_END, name)
    # A trailing slash in an unquoted attribute value is part of the value, not a self-closing marker.
    is_self_closing = attr_text.endswith("/") and all(
        attr.end() < len(attr_text) for attr in _ATTRIBUTE.finditer(attr_text)
    )
    return _ParsedTag(
        _EMPTY if is_self_closing or name in VOID_ELEMENTS else _START, name, attr_text
    )


def _find_element_ends(
    kind: np.ndarray, name: np.ndarray, page_end: np.ndarray
) -> np.ndarray:
    """Return the tag index at which each element ends, plus a sentinel so the array is never empty."""
    ends = np.append(np.where(kind == _START, page_end, 0), 0)
    # Resolve well-formed markup by repeatedly removing adjacent pairs of matching start and end tags.
    unmatched = np.flatnonzero((kind == _START) | (kind == _END))
    for _ in range(_MAX_WELL_FORMED_DEPTH):
        is_start = kind[unmatched] == _START
        names = name[unmatched]
        pairs = np.flatnonzero(
            is_start[:-1] & ~is_start[1:] & (names[:-1] == names[1:])
        )
        ends[unmatched[pairs]] = unmatched[pairs + 1]
        unmatched = np.delete(unmatched, np.concatenate([pairs, pairs + 1]))

    # Fall back to a stack for the remaining malformed or deeply nested markup.
    stack, open_counts = [], defaultdict(int)
    for index, is_start, name_id in zip(
        unmatched.tolist(),
        (kind[unmatched] == _START).tolist(),
        name[unmatched].tolist(),
    ):
        if is_start:
            stack.append((index, name_id))
            open_counts[name_id] += 1
        elif open_counts[name_id]:
            closed_name_id = None
            while closed_name_id != name_id:
                start, closed_name_id = stack.pop()
                open_counts[closed_name_id] -= 1
                ends[start] = index
    return ends


def _slice_strings(data: pa.Buffer, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Extract the strings at the given byte ranges, which must be ascending and non-overlapping."""
    offsets = np.append(0, np.column_stack([first, last]).ravel())
    with_gaps = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def _find_first_in_ranges(
    positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first of the sorted ``positions`` in each range (0 if none), and a mask of ranges with no match."""
    candidates = np.append(positions, np.iinfo(np.int64).max)[
        np.searchsorted(positions, low)
    ]
    return np.where(candidates < high, candidates, 0), candidates >= high


def _find_all_in_ranges(
    positions: np.ndarray, low: np.ndarray, high: np.ndarray, limit: int | None = None
) -> tuple:
    """Return the indices of the sorted ``positions`` in each range, as list offsets and a flat index array."""
    starts = np.searchsorted(positions, low)
    counts = np.clip(np.searchsorted(positions, high) - starts, 0, limit)
    offsets = np.append(0, np.cumsum(counts))
    return offsets, np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def _decode_text_array(texts: pa.Array) -> pa.Array:
    needs_decoding = pc.match_substring(texts, "&")
    return pc.replace_with_mask(
        texts,
        needs_decoding,
        pa.array(
            map(_decode_entities, texts.filter(needs_decoding).to_pylist()), pa.string()
        ),
    )


def _decode_attribute(raw: str | None) -> str | None:
    """Decode HTML entities, preserving URL parameters that only look like entities, such as ``&copy=2``."""
    if raw is None or raw.count("&") == raw.count("&amp;"):
        return raw and raw.replace("&amp;", "&")
    return _ENTITY.sub(
        lambda entity: (
            html5.get(entity[1], entity[0])
            if entity[1]
            else _decode_entities(entity[0])
        ),
        raw,
    )


def _decode_entities(text: str) -> str:
    # Truncate decimal entities to avoid Python's int conversion limit. Eight digits already exceed the Unicode range.
    return unescape(_DECIMAL_ENTITY.sub(r"&#\1", text) if "&#" in text else text)
