"""Near-duplicate detection using MinHash LSH and connected components.

Rows with the same shingle set form one graph node, and nodes that share an LSH bucket are
candidates. Buckets with the same minimum node id (`hub`) mostly contain the same nodes, so they are
merged into one *candidate group*. A group may have millions of nodes, so its pairs are never
materialized. Instead, it is partitioned into tiles of bounded size. Each tile filters candidates by
signature, verifies them on full shingle sets, and emits only the edges needed to connect them.

1. Assign each node to at most two tiles per candidate group. This fully resolves groups that fit in
   one tile, and connects duplicates in larger groups through overlapping tiles.
2. If a larger group still spans multiple components, compare the nodes outside its largest
   component with all other nodes in the group, block by block.

Every pair that shares a bucket is therefore checked unless it is already connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wakeline.llm import bloom, columns, minhash
from wakeline.llm.batches import unpack_matrix
from wakeline.llm.components import connected_components
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.survivors import deduplicate_by_group
from wakeline.operators.hot_keys import salted_join, with_totals
from wakeline.operators.ordering import first_per_key
from wakeline.sources.scratch import materialize

# Node weight is shingle count plus a fixed overhead, which caps a block at about 1,000 nodes.
BLOCK_WEIGHT = 2**19
_NODE_WEIGHT = 2**9


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per node and candidate group (`hub`), with the group's `family_weight`."""
    weight = (col("n_shingles") + _NODE_WEIGHT).alias("weight")
    banded = nodes.select("node", "ref", weight, explode("buckets").alias("bucket"))
    may_be_shared = bloom.build_duplicate_filter(banded.select("bucket"))("bucket")
    banded = materialize(banded.where(may_be_shared), "banded")
    members = with_totals(
        banded, "bucket", "node", hub=(F.min, "node"), last=(F.max, "node")
    )
    members = members.where("hub < last").drop("bucket", "last").distinct()
    members = materialize(members, "family-members")
    weighted_members = with_totals(
        members, "hub", "node", family_weight=(F.sum, "weight")
    )
    return materialize(weighted_members, "families")


def _find_similar_pairs(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find edges between similar nodes per tile. Two-sided tiles only compare across sides."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        (tile,) = tile.sort_by([("side", "descending")]).combine_chunks().to_batches()
        signatures = unpack_matrix(tile["signature"], config.n_hashes)
        roots = tile["root"].to_numpy()
        split = tile["side"].true_count
        pairs = list(
            minhash.find_spanning_edges(tile["text"], signatures, roots, split, config)
        )
        edges = tile["node"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"node": edges[:, 0], "partner": edges[:, 1]})

    tiles = tiles.select("hub", "tile", "side", "node", "root", "signature", "text")
    return tiles.groupBy("hub", "tile").applyInArrow(
        find_tile_edges, "node long, partner long"
    )


def _build_overlapping_tiles(
    groups: DataFrame, texts: DataFrame, block_weight: int
) -> DataFrame:
    n_tiles = ceil(col("family_weight") / block_weight)
    tile_ids = (pmod(xxhash64("node", lit(seed)), n_tiles) for seed in range(2))
    tiles = array_distinct(array(*tile_ids))
    return groups.join(texts, "node").withColumns(
        {"tile": explode(tiles), "side": lit(False), "root": col("node")}
    )


def _find_prunable_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes with too many unshared shingles to be similar to any other node in `texts`.

    Pruning them removes dissimilar texts that only share a candidate group due to boilerplate.
    """
    n_shared = col("n_shingles") - col("count")
    return (
        minhash.count_shingle_frequencies(texts.select("node", "text"), config)
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .count()
        .join(texts.select("node", "n_shingles"), "node")
        .where(~config.reached(n_shared, col("n_shingles"), n_shared))
    )


def _build_cross_block_tiles(
    members: DataFrame, texts: DataFrame, block_weight: int
) -> DataFrame:
    """Build a tile per pair of blocks in a group, skipping pairs within its largest component."""
    group_stats = (
        members.groupBy("hub", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max(struct("weight", "root")).alias("major"),
            F.sum("weight").alias("total"),
        )
        .where("total > major.weight")
    )
    minor_blocks = ceil((col("total") - col("major.weight")) / block_weight)
    major_blocks = ceil(col("major.weight") / block_weight)
    is_minor = col("root") != col("major.root")
    node_hash = xxhash64("node")
    block = when(is_minor, pmod(node_hash, minor_blocks))
    block = block.otherwise(minor_blocks + pmod(node_hash, major_blocks))
    n_tiles = minor_blocks + when(is_minor, major_blocks).otherwise(0)
    other = col("other")
    tile = least(block, other) * (minor_blocks + major_blocks) + greatest(block, other)
    return (
        salted_join(members, group_stats, "hub", "node")
        .join(texts, "node")
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns({"tile": tile, "side": block < other})
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, block_weight: int
) -> DataFrame:
    groups = _build_candidate_groups(nodes)
    texts = texts.where(bloom.membership(groups.select("ref"))("ref"))
    texts = first_per_key(texts, ["ref"], length("text")).join(nodes, "ref")
    texts = materialize(
        texts.select("node", "n_shingles", "signature", "text"), "family-texts"
    )
    edges = _find_similar_pairs(
        _build_overlapping_tiles(groups, texts, block_weight), config
    )
    roots = connected_components(edges)

    oversized = groups.where(col("family_weight") > block_weight).select(
        "hub", "node", "weight"
    )
    if oversized.isEmpty():
        return roots
    texts = texts.where(bloom.membership(oversized.select("node"))("node"))
    oversized = oversized.join(_find_prunable_nodes(texts, config), "node", "left_anti")
    oversized = oversized.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    tiles = _build_cross_block_tiles(
        materialize(oversized, "crowd"), texts, block_weight
    )
    return connected_components(roots.union(_find_similar_pairs(tiles, config)))


def _group_duplicates(
    docs: DataFrame, config: SimilarityConfig, block_weight: int
) -> DataFrame:
    texts = docs.select(columns.doc_ref(), columns.text_bytes())
    # `serial` distinguishes duplicate rows. Materialize it so the generated ids stay stable.
    rows = minhash.compute_sketches(texts, config).withColumn(
        "serial", monotonically_increasing_id()
    )
    rows = materialize(rows, "sketches")
    non_empty = rows.where("digest IS NOT NULL")
    nodes = first_per_key(non_empty, ["digest"], "ref").withColumnRenamed(
        "serial", "node"
    )
    nodes = materialize(nodes, "nodes")

    roots = _find_component_roots(nodes, texts, config, block_weight)
    groups = nodes.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS group"
    )
    base_cols = ["ref", "serial", "n_shingles"]
    grouped = salted_join(non_empty, groups, "digest", "serial").select(
        *base_cols, "group"
    )
    grouped = grouped.union(rows.where("digest IS NULL").select(*base_cols, "serial"))
    sort_key = struct(isnull("ref.doc_id").alias("unnamed"), "ref", "serial")
    aggregations = {"winner": (F.min, sort_key), "group_size": (F.sum, lit(1))}
    return with_totals(
        materialize(grouped, "grouped"), "group", "serial", **aggregations
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept and group_size for each input row.

    `component_id` is the smallest id in a connected component of similar texts, and that row is
    kept. Null or empty texts never match, and long texts are compared in full. Shingles are
    compared by 64-bit hash. Each row is matched on its own text, and exactly one row per component
    is kept: null ids sort last, and ties are broken by text hash. Empty input produces an empty
    result. `block_weight` limits the work per tile and does not affect the result.
    """
    return _group_duplicates(docs, config, block_weight).select(
        *("ref.doc_id", "n_shingles"),
        col("winner.ref.doc_id").alias("component_id"),
        (col("serial") == col("winner.serial")).alias("kept"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    duplicates = _group_duplicates(docs, config, block_weight).where("group_size > 1")
    return deduplicate_by_group(
        docs, duplicates, exempt=~columns.text().rlike(columns.WORD_PATTERN)
    )
