"""Flatten the tables in race cards and result pages to one record per (table row, cell) pair.

Unclosed tags nest, so even a small page can produce a very large number of pairs. They are
therefore streamed in bounded batches rather than materialized as one value per page.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wakeline.functions.markup import PageBatch, ParseCache
from wakeline.functions.selectors import (
    CONCATENATED_TEXT,
    TEXT_LENGTH,
    SPACE_JOINED_TEXT,
    iter_page_chunks,
)
from wakeline.functions.urls import CARD, RESULT
from wakeline.operators.pages import get_latest_fetches
from wakeline.operators.sections import RESULT_TABLES, TD, TR
from wakeline.session import configure_arrow_batch_size

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = (
    "page_id bigint, row_no int, cell_no int, table_no int, glued string, spaced string"
)
_CELLS_PER_BATCH = 2**16
# Target cell content size per batch, measured in characters plus tags.
_CONTENT_SIZE_PER_BATCH = 2**21


def _table_numbers(pages: PageBatch) -> np.ndarray:
    """Map each position to the per-page index of its innermost enclosing result table, or -1."""
    tables, offsets, counts = RESULT_TABLES.inside(pages, pages.roots)
    numbers = np.full(len(pages.ends), -1, np.int32)
    for table, number in zip(
        tables, np.arange(len(tables)) - np.repeat(offsets, counts)
    ):
        numbers[table : pages.ends[table]] = number
    return numbers


def _iter_cell_batches(
    pages: PageBatch, page_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    rows, row_offsets, row_counts = TR.inside(pages, pages.roots)
    cells, cell_offsets, cell_counts = TD.inside(pages, rows)
    page_by_row = np.repeat(np.arange(len(row_offsets)), row_counts)
    table_by_row = _table_numbers(pages)[rows]
    pair_offsets = np.insert(np.cumsum(cell_counts), 0, 0)
    for start in range(0, pair_offsets[-1], _CELLS_PER_BATCH):
        pair_indices = np.arange(start, min(start + _CELLS_PER_BATCH, pair_offsets[-1]))
        row_indices = np.searchsorted(pair_offsets, pair_indices, "right") - 1
        cell_indices = pair_indices - pair_offsets[row_indices]
        cell_nodes = cells[cell_offsets[row_indices] + cell_indices]
        cumulative_size = np.cumsum(
            TEXT_LENGTH.read(pages, cell_nodes).to_numpy()
            + pages.ends[cell_nodes]
            - cell_nodes
        )
        split_points = (
            np.flatnonzero(np.diff(cumulative_size // _CONTENT_SIZE_PER_BATCH)) + 1
        )
        for row_idx, cell_idx, nodes in zip(
            *(
                np.split(array, split_points)
                for array in (row_indices, cell_indices, cell_nodes)
            )
        ):
            yield pa.record_batch(
                {
                    "page_id": page_ids.take(page_by_row[row_idx]),
                    "row_no": pa.array(
                        row_idx - row_offsets[page_by_row[row_idx]] + 1, pa.int32()
                    ),
                    "cell_no": pa.array(cell_idx + 1, pa.int32()),
                    "table_no": pa.array(
                        table_by_row[row_idx], mask=table_by_row[row_idx] < 0
                    ),
                    "glued": CONCATENATED_TEXT.read(pages, nodes),
                    "spaced": SPACE_JOINED_TEXT.read(pages, nodes),
                }
            )


def page_table_cells(attempts: DataFrame) -> DataFrame:
    """Return the position and text of every table cell in the race cards and result pages.

    The extracted cells are as large as the page itself, so pages are deduplicated before parsing.
    """

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_cache = ParseCache()
        for batch in batches:
            for chunk in iter_page_chunks(batch["html"]):
                yield from _iter_cell_batches(
                    PageBatch(batch["html"][chunk], parse_cache),
                    batch["page_id"][chunk],
                )

    configure_arrow_batch_size(attempts.sparkSession)
    pages = get_latest_fetches(attempts, CARD, RESULT).select("page_id", "html")
    return pages.mapInArrow(flatten, _SCHEMA)
