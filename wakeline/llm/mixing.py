"""Mix sources to target weights by systematic sampling.

Each source gets a target word count, which sets the expected number of copies of its documents.
One random offset is added to the source's cumulative sum of expected copies, and a document is
emitted once for every integer boundary its interval crosses. Documents are ordered by size, so the
sampled word count differs from the target by less than the source's longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm import columns
from wakeline.operators.ordering import running_totals
from wakeline.sources.scratch import materialize

# Number of salt buckets used to assign row numbers to documents of the same source and size.
_NUM_SALTS = 1024


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    `weights` maps sources (None for a null source) to weights; unlisted sources are excluded.
    A sequence of weights is assigned round-robin to the sources in code point order, nulls last.
    The total word budget is `volume` times the corpus word count. No source is repeated more than
    `max_epochs` times; any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def _source_weight(config: MixConfig) -> Column:
    name = col("source.name")
    if isinstance(config.weights, Mapping):
        cases = (when(name.eqNullSafe(s), float(w)) for s, w in config.weights.items())
        return coalesce(*cases, lit(0.0))
    position = row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return get(lit([float(w) for w in config.weights]), position % len(config.weights))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add the `target` word count to a DataFrame with one row per source, using water-filling.

    Sources saturate in order of capacity per unit weight. For each source, assuming all earlier
    ones are saturated gives a lower bound on words per unit weight. The largest bound is exact.
    """
    weight = col("weight")
    capacity = col("source_size") * float(config.max_epochs)
    window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    prior_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(all_rows) * float(config.volume)
    remaining_words = budget - zeroifnull(F.sum(capacity).over(prior_rows))
    remaining_weight = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(prior_rows)
    )
    words_per_unit = zeroifnull(F.max("bound").over(all_rows))
    return (
        sources.withColumn("weight", _source_weight(config))
        .withColumn(
            "bound", when(weight > 0, try_divide(remaining_words, remaining_weight))
        )
        .select(
            "source",
            "source_size",
            least(capacity, weight * words_per_unit).alias("target"),
        )
    )


def _with_sizes(docs: DataFrame, source_col: str, *extra_cols: Column) -> DataFrame:
    return docs.select(
        *extra_cols,
        columns.doc_id(),
        # Wrap the source in a struct to make it a null-safe join key.
        struct(col(source_col).cast("string").alias("name")).alias("source"),
        regexp_count(columns.text(), lit(columns.WORD_PATTERN))
        .cast("long")
        .alias("size"),
        xxhash64(columns.doc_ref()).alias("draw"),
    ).withColumn("salt", pmod("draw", lit(_NUM_SALTS)))


def _with_copy_counts(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the number of `copies` to emit for each document.

    Rows are numbered within salt buckets and then offset, so no source is sorted in a single task.
    """
    keys = ["source", "size", "salt"]
    buckets = materialize(
        sized_docs.groupBy(*keys).agg(count("*").alias("n")), "mix-cells"
    )
    sources = buckets.groupBy("source").agg(
        F.sum(col("n") * col("size")).alias("source_size")
    )
    targets = materialize(_with_targets(sources, config), "mix-targets")
    targets_by_size = (
        buckets.select("source", "size").distinct().join(targets, "source")
    )
    buckets = running_totals(
        buckets, ["source"], col("size"), ["salt"], through=col("n")
    )
    buckets = buckets.join(targets_by_size, ["source", "size"])

    row_in_bucket = row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "doc_id")
    )
    expected_copies = least(
        zeroifnull(try_divide("target", "source_size")), lit(float(config.max_epochs))
    )
    offset = shiftrightunsigned(xxhash64("source", lit(config.seed)), 11) / 2.0**53
    # Each full epoch adds one copy regardless of position, so only fractional parts are summed.
    epochs = floor(expected_copies)

    def count_extras(rank: Column) -> Column:
        return floor(rank * (expected_copies - epochs) + offset)

    rank = col("position")
    return (
        sized_docs.withColumn("in_cell", row_in_bucket)
        .join(buckets, keys)
        .withColumn("position", col("through") - col("n") + col("in_cell"))
        .withColumn(
            "copies",
            epochs + (count_extras(rank) > count_extras(rank - 1)).cast("long"),
        )
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, copies and source for each input row.

    Sizes are word counts, and `taken` is size times copies. Null is treated as its own source. Null
    or empty texts have size 0, and sources without words are not sampled. Long texts are never
    truncated. Duplicate rows and rows with a null id count as separate documents. Ties in size are
    broken by hash, so the plan is deterministic. Empty input produces an empty plan.
    """
    return _with_copy_counts(
        materialize(_with_sizes(docs, source_col), "mix-sizes"), config
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (col("size") * col("copies")).alias("taken"),
        "copies",
        col("source.name").alias("source"),
    )


def mix(docs: DataFrame, config: MixConfig, source_col: str = "source") -> DataFrame:
    """Return each row of `docs` unchanged, repeated by its copy count from `plan_mix`."""
    plan = _with_copy_counts(_with_sizes(docs, source_col, columns.pack_row()), config)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("row", exploded_copies).select("row.*")
