"""Match HTML start and end tags. This is the only step that needs a stack, so it runs in Python.

Parsing rules: names are case-insensitive; comments, `script` and `style` contain no elements or
text; void and self-closing elements are empty; end tags are never implied; an end tag closes
everything up to the nearest matching open tag, or is ignored if there is none; any remaining
elements are closed at the end of the page.

Pages are generated from a few templates, so they are split into segments (a tag and the text
after it), and each distinct segment and tag sequence is parsed only once.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Replaces bytes and entities that cannot be decoded.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Approximate size limit of the parse cache, and the overhead per entry on top of its text.
REMEMBERED_BYTES = 2**24
_CACHE_ENTRY_BYTES = 300

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Spans in which a nested "<" does not start a tag: comments, scripts, styles, and tags containing
# "<". Before a page is split, they are delimited with a byte that never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_TAG_BODY_PATTERN = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]))*"""
_COMMENT_OR_RAW_TEXT_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<(?:script|style)(?:\s{_TAG_BODY_PATTERN})?/>",
        r"<script[\s/>].*?(?:</script\s*>|\z)",
        r"<style[\s/>].*?(?:</style\s*>|\z)",
        r"<[!?/][^<>]*<[^>]*>?",
        rf"""<[a-z]{_TAG_BODY_PATTERN}(?:<|=\s*(?:<|"[^"]*<[^"]*"|'[^']*<[^']*')){_TAG_BODY_PATTERN}>""",
    ]
)
_SEGMENT_PATTERN = re.compile(
    r"""(?: <!--.* | <(?:script|style)[\s/>].*   # holds nothing
          | </(?P<closes>[^\s/>]*+) [^>]*+ >     # end tag
          | <(?P<opens>[a-z][^\s/>=]*+)          # start tag; a quoted ">" does not end it
             (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'?)?)*+) >
          | <[!?] [^>]*+ >                       # declaration
          | <[a-z/!?] .*                         # tag that is cut off
        )? (?P<text>.*)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Lookup table of the bytes that start markup when they follow "<"; any other "<" is literal text.
_IS_MARKUP_START = np.array(
    [bool(re.match(b"[A-Za-z/!?]", bytes([byte]))) for byte in range(256)]
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute, "&copy=1" is a query parameter and not an entity.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|\w+;)", re.ASCII)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return REPLACEMENT_CHAR


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _ATTRIBUTE_ENTITY_PATTERN.sub(
            lambda m: _decode_entities(m[0]), "".join(value)
        )
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Check for a void tag or a trailing slash that is not part of an unquoted attribute value."""
    return tag in _VOID_TAGS or (
        attributes[-1:] == "/" and _ATTRIBUTE_PATTERN.sub(" ", attributes)[-1] == "/"
    )


def _split_segments(html: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments of all pages in order, and each page's offset."""
    html = pc.replace_substring(
        html.cast(pa.large_binary()), _SEPARATOR, REPLACEMENT_CHAR
    )
    html = pc.replace_substring_regex(
        html, _COMMENT_OR_RAW_TEXT_PATTERN, _SEPARATOR + rb"\0" + _SEPARATOR
    )
    # Prepend a no-op end tag so that every page has a first segment to serve as its root.
    html = pc.binary_replace_slice(html.fill_null(b""), 0, 0, "</>")
    page_starts = np.frombuffer(html.buffers()[1], np.int64, len(html) + 1)
    data = np.frombuffer(html.buffers()[2], np.uint8, page_starts[-1])

    candidates = np.flatnonzero((data == ord("<")) | (data == ord(_SEPARATOR)))
    is_separator = data[candidates] == ord(_SEPARATOR)
    is_tag = _IS_MARKUP_START.take(data.take(candidates + 1, mode="clip"))
    in_delimited_span = np.logical_xor.accumulate(is_separator)
    offsets = np.append(
        candidates[is_separator | (is_tag & ~in_delimited_span)], len(data)
    )
    buffers = [None, pa.py_buffer(offsets), html.buffers()[2]]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments.dictionary_encode(), np.searchsorted(offsets, page_starts)


def _match_tags(tag_codes: bytes) -> np.ndarray:
    """Return each element's end position. Code +n opens tag n, -n closes it, 0 does neither."""
    codes = np.frombuffer(tag_codes, np.int32).tolist()
    ends = [len(codes), *range(1, len(codes))]
    stack = []
    open_count = defaultdict(int)
    for position, code in enumerate(codes):
        if code > 0:
            stack.append(position)
            open_count[code] += 1
            ends[position] = len(codes)
        elif open_count[-code]:
            closed_code = None
            while closed_code != -code:
                start = stack.pop()
                closed_code, ends[start] = codes[start], position
                open_count[closed_code] -= 1
    return np.array(ends)


class _MemoCache(dict):
    """Memoizes a function by its input text and tracks approximate memory usage in bytes."""

    def __init__(self, function: Callable):
        self._function, self.nbytes = function, 0

    def __missing__(self, text: bytes | str):
        self.nbytes += _CACHE_ENTRY_BYTES + 3 * len(text)
        self[text] = result = self._function(text)
        return result


class ParseCache:
    """Caches parsed segments, attributes and tag sequences across pages."""

    def __init__(self):
        self._forget()

    def forget_if_full(self) -> None:
        """Clear the cache if full. Call only between batches, as this invalidates tag codes."""
        if (
            self.segments.nbytes + self.attributes.nbytes + self.ends.nbytes
            > REMEMBERED_BYTES
        ):
            self._forget()

    def _forget(self) -> None:
        tag_ids = {"": 0}

        def parse_segment(raw: bytes) -> tuple[int, str, str, str]:
            """Parse a segment into its tag code, start tag name, raw attributes and text."""
            decoded = raw.removeprefix(_SEPARATOR).decode(errors="replace")
            end_tag, start_tag, attributes, text = _SEGMENT_PATTERN.match(
                decoded
            ).groups("")
            tag = (start_tag or end_tag).lower()
            tag_id = tag_ids.setdefault(tag, len(tag_ids))
            if end_tag:
                code = -tag_id
            else:
                code = 0 if _is_self_closing(tag, attributes) else tag_id
            return code, start_tag.lower(), attributes, _decode_entities(text).strip()

        self.segments = _MemoCache(parse_segment)
        self.attributes = _MemoCache(_parse_attributes)
        self.ends = _MemoCache(_match_tags)


class PageBatch:
    """A batch of pages as one sequence of segments. Accepts any bytes; null is an empty page.

    An element is identified by the position of its start tag and extends to `ends[element]`.
    `roots` holds each page's root, and `nowhere` is an empty sentinel for missing elements.
    Selectors cache their matches in `selected` and record per-element errors in `faults`.
    """

    def __init__(self, html: pa.Array, templates: ParseCache):
        templates.forget_if_full()
        segments, offsets = _split_segments(
            pa.concat_arrays([html, pa.nulls(1, html.type)])
        )
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        codes, tags, self._attributes, texts = zip(
            *[templates.segments[raw] for raw in distinct]
        )
        self._templates = templates
        self._tags = np.array(tags, object)
        self._texts = pa.array(texts, pa.string())
        self._segment_at = segments.indices.to_numpy().astype(np.intp)

        tag_codes = np.array(codes, np.int32)[self._segment_at]
        self.roots = offsets[:-2]
        self.nowhere = offsets[-2]
        self.ends = np.repeat(offsets[:-1], np.diff(offsets)) + np.concatenate(
            [
                templates.ends[tag_codes[start:stop].tobytes()]
                for start, stop in pairwise(offsets)
            ]
        )
        self.text_nodes = self._positions(np.flatnonzero(pc.binary_length(self._texts)))
        self.selected: dict[Hashable, np.ndarray] = {}
        self.faults: dict[int, str] | None = None

    @cached_property
    def text_before(self) -> np.ndarray:
        """The cumulative number of text characters before each position."""
        lengths = pc.utf8_length(self._texts).to_numpy()[self._segment_at]
        return np.insert(np.cumsum(lengths, dtype=np.int64), 0, 0)

    def find(
        self, tag: str, attribute: str | None = None, pattern: str = ""
    ) -> np.ndarray:
        """Find elements by tag name, optionally only those whose `attribute` matches `pattern`."""
        if attribute is None:
            return self._positions(self._opening(tag))
        matches = re.compile(pattern).search
        values = self._values(tag, attribute).items()
        return self._positions([segment for segment, value in values if matches(value)])

    def attribute(self, elements: np.ndarray, tag: str, name: str) -> pa.Array:
        values = self._values(tag, name)
        segments = self._segment_at[elements].tolist()
        return pa.array([values.get(segment, "") for segment in segments], pa.string())

    def texts(self, nodes: np.ndarray) -> pa.Array:
        return self._texts.take(self._segment_at[nodes])

    def _opening(self, tag: str) -> list[int]:
        return np.flatnonzero(self._tags == tag).tolist()

    def _values(self, tag: str, name: str) -> dict[int, str]:
        return {
            segment: attributes[name]
            for segment in self._opening(tag)
            if name
            in (attributes := self._templates.attributes[self._attributes[segment]])
        }

    def _positions(self, segments: Sequence[int]) -> np.ndarray:
        mask = np.zeros(len(self._tags), bool)
        mask[segments] = True
        return np.flatnonzero(mask.take(self._segment_at))
