"""Extract text from HTML pages into Spark columns, as `xpath` does for XML.

    cells = Elements("tr").each(Elements("td").each(CONCATENATED_TEXT))
    pages.select(extract_html("html", cells))    # array<array<string>>

This module has no race-specific logic. A missing element yields '' or an empty array, never null.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wakeline.functions import markup
from wakeline.functions.markup import PageBatch, ParseCache

# Pickle these two modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough for pages to share templates; parsing uses about ten times this much memory.
MAX_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class Extractor:
    """A vectorized function that extracts a value from each element, and its Spark return type."""

    data_type: str
    read: Callable[[PageBatch, np.ndarray], pa.Array]


def _build_list_array(
    starts: np.ndarray, counts: np.ndarray, get_items: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    """Build an array with one list for each range of item indices."""
    offsets = np.insert(np.cumsum(counts), 0, 0)
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), get_items(indices))


def _extract_text_nodes(pages: PageBatch, elements: np.ndarray) -> pa.Array:
    starts, stops = np.searchsorted(pages.text_nodes, [elements, pages.ends[elements]])
    return _build_list_array(
        starts, stops - starts, lambda indices: pages.texts(pages.text_nodes[indices])
    )


def _extract_text_length(pages: PageBatch, elements: np.ndarray) -> pa.Array:
    return pa.array(
        pages.text_before[pages.ends[elements]] - pages.text_before[elements]
    )


def _extract_with_error_isolation(
    extractor: Extractor, pages: PageBatch, elements: np.ndarray
) -> pa.Array:
    """Extract values. Under `isolate_errors`, bisect to find failing elements; they yield empty values."""
    try:
        return extractor.read(pages, elements)
    except Exception as exc:
        if pages.faults is None or not len(elements):
            raise
        if len(elements) == 1:
            pages.faults[elements[0]] = f"{type(exc).__name__}: {exc}"
            return extractor.read(pages, np.array([pages.nowhere]))
    halves = np.array_split(elements, 2)
    return pa.concat_arrays(
        [_extract_with_error_isolation(extractor, pages, half) for half in halves]
    )


def extract_fields(**readings: Extractor) -> Extractor:
    """Combine named extractors into one that returns a struct for each element."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        values = [extractor.read(pages, elements) for extractor in readings.values()]
        return pa.StructArray.from_arrays(values, list(readings))

    fields_ddl = ", ".join(
        f"{name}: {extractor.data_type}" for name, extractor in readings.items()
    )
    return Extractor(f"struct<{fields_ddl}>", read)


# An element's stripped, non-empty text nodes: as an array, concatenated, and joined with spaces.
TEXT_NODES = Extractor("array<string>", _extract_text_nodes)
CONCATENATED_TEXT = Extractor(
    "string",
    lambda pages, elements: pc.binary_join(_extract_text_nodes(pages, elements), ""),
)
SPACE_JOINED_TEXT = Extractor(
    "string",
    lambda pages, elements: pc.binary_join(_extract_text_nodes(pages, elements), " "),
)
# The number of characters in CONCATENATED_TEXT, computed without building the string.
TEXT_LENGTH = Extractor("bigint", _extract_text_length)
# An element's start and stop positions. Only meaningful for comparing spans within one page.
SPAN = extract_fields(
    start=Extractor("bigint", lambda pages, elements: pa.array(elements)),
    stop=Extractor("bigint", lambda pages, elements: pa.array(pages.ends[elements])),
)


@dataclass(frozen=True)
class Elements:
    """Selects descendant elements by tag, in document order.

    Matches can be filtered to those whose `attribute` matches `pattern`, and with `where`.
    """

    tag: str
    attribute: str | None = None
    pattern: str = ""
    tests: tuple[tuple[Extractor, int, float], ...] = ()

    def where(self, metric: Extractor, least: int, most: float = np.inf) -> "Elements":
        """Filter to elements for which a count or length is within an inclusive range.

        Unclosed tags nest, so each of n rows can contain all the text after it. Filtering rows
        here avoids the cost of extracting that text.
        """
        return replace(self, tests=(*self.tests, (metric, least, most)))

    def each(self, extractor: Extractor) -> Extractor:
        def read(pages: PageBatch, parents: np.ndarray) -> pa.Array:
            matches, starts, counts = self.inside(pages, parents)
            return _build_list_array(
                starts,
                counts,
                lambda indices: _extract_with_error_isolation(
                    extractor, pages, matches[indices]
                ),
            )

        return Extractor(f"array<{extractor.data_type}>", read)

    def nth(self, index: int, extractor: Extractor) -> Extractor:
        """Apply `extractor` to the match at the zero-based `index`."""

        def read(pages: PageBatch, parents: np.ndarray) -> pa.Array:
            matches, starts, counts = self.inside(pages, parents)
            selected = np.full(len(parents), pages.nowhere)
            selected[counts > index] = matches[starts[counts > index] + index]
            return extractor.read(pages, selected)

        return Extractor(extractor.data_type, read)

    def first(self, extractor: Extractor) -> Extractor:
        return self.nth(0, extractor)

    def count(self) -> Extractor:
        return Extractor(
            "bigint", lambda pages, parents: pa.array(self.inside(pages, parents)[2])
        )

    def value_of(self, attribute: str) -> Extractor:
        """Extract an attribute of a matched element, for use with `each` or `nth`."""
        return Extractor(
            "string",
            lambda pages, matches: pages.attribute(matches, self.tag, attribute),
        )

    def inside(self, pages: PageBatch, parents: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return all matches, along with each parent's first match index and match count."""
        if self not in pages.selected:
            matches = pages.find(self.tag, self.attribute, self.pattern)
            for metric, least, most in self.tests:
                values = metric.read(pages, matches).to_numpy()
                matches = matches[(values >= least) & (values <= most)]
            pages.selected[self] = matches
        matches = pages.selected[self]
        starts, stops = np.searchsorted(matches, [parents + 1, pages.ends[parents]])
        return matches, starts, np.maximum(stops - starts, 0)


def with_class(tag: str, class_name: str) -> Elements:
    return Elements(tag, "class", rf"(?<!\S){class_name}(?!\S)")


def isolate_errors(extractor: Extractor) -> Extractor:
    """Extract a struct of `value` and the page's first `error`. Failed rows do not affect others."""

    def read(pages: PageBatch, roots: np.ndarray) -> pa.Array:
        pages.faults = {}
        value = _extract_with_error_isolation(extractor, pages, roots)
        errors = [None] * len(roots)
        for element, message in sorted(pages.faults.items(), reverse=True):
            errors[np.searchsorted(roots, element, "right") - 1] = message
        pages.faults = None
        return pa.StructArray.from_arrays(
            [value, pa.array(errors, "string")], ["value", "error"]
        )

    return Extractor(f"struct<value: {extractor.data_type}, error: string>", read)


def iter_page_chunks(html: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive pages, each at most `MAX_CHUNK_BYTES` excluding its last page."""
    sizes = pc.binary_length(html).fill_null(0).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // MAX_CHUNK_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(html)])
    )


def extract_html(html: Column | str, extractor: Extractor) -> Column:
    """Apply `extractor` to each page using an Arrow UDF."""
    # Each task gets its own empty copy of the cache and reuses it across batches.
    cache = ParseCache()

    def read_chunk(chunk: pa.Array) -> pa.Array:
        pages = PageBatch(chunk, cache)
        return extractor.read(pages, pages.roots)

    @arrow_udf(extractor.data_type)
    def read_markup(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [read_chunk(batch[chunk]) for chunk in iter_page_chunks(batch)]
        )

    # Mark the UDF nondeterministic, or the optimizer copies it into filters and reparses each page.
    return read_markup.asNondeterministic()(html)
