"""Score document quality by co-training two feature views (Blum and Mitchell, 1998).

The *content* view uses word and byte frequencies. The *metadata* view excludes the wording and
uses columns such as the source, along with document size and layout. In each round, both
classifiers score the whole corpus, and each one's most confident predictions on unlabelled
documents become pseudo-labels for the other. Both are then calibrated on held-out labels and
combined in log-odds space, assuming the views are conditionally independent given the label.

Texts are scanned once to build a feature table. Only a bounded sample is collected to the driver.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    rint,
    struct,
    tanh,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wakeline.llm import columns, logistic
from wakeline.llm.batches import (
    Columns,
    map_batches,
    map_chunks,
    owners,
    pack_matrix,
    unpack_binary,
    unpack_matrix,
)
from wakeline.llm.hashing import lower_ascii, mix64, hash_spans, find_word_bounds
from wakeline.llm.labels import get_consistent_labels
from wakeline.llm.logistic import LinearModel
from wakeline.operators.ordering import first_per_key, top_per_key
from wakeline.sources.scratch import materialize

_WORD_BUCKETS = 768
# Number of features per view. Features are stored as uint8, where _QUANTIZATION_SCALE means 1.0.
FEATURE_DIMS = {"content": _WORD_BUCKETS + 256, "metadata": 512}
_QUANTIZATION_SCALE = 255
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_RIDGE_PENALTIES = {
    "content": 0.1 * _QUANTIZATION_SCALE**2,
    "metadata": 1.0 * _QUANTIZATION_SCALE**2,
}
_VOTE_SALT_BUCKETS = 64


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sampling and pseudo-labelling settings for co-training.

    At most `max_labelled` labelled rows are sampled by hash, and a quarter of each class is held
    out for calibration. In each of `rounds` rounds, each view pseudo-labels at most `per_round`
    documents with a confidence of at least `min_confidence`. Per-class quotas follow the class
    distribution of the labels.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    per_round: int = 500
    min_confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, the prior log odds, and pseudo-label counts received per view."""

    views: dict[str, LinearModel]
    prior: float
    taught: dict[str, int]


def _counts(
    row_indices: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int
) -> np.ndarray:
    flat_indices = row_indices * n_buckets + buckets.astype(np.int64)
    return np.bincount(flat_indices, minlength=n_rows * n_buckets).reshape(
        n_rows, n_buckets
    )


def _quantize_sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.rint(_QUANTIZATION_SCALE * np.sqrt(frequencies)).astype(np.uint8)


def _extract_features(chunk: pa.RecordBatch) -> Columns:
    n_rows = len(chunk)
    data, offsets = unpack_binary(chunk["text"])
    starts, ends = find_word_bounds(data, offsets)
    row_indices = owners(offsets)
    buckets = hash_spans(lower_ascii(data), starts, ends) % _WORD_BUCKETS
    word_counts = _counts(row_indices[starts], buckets, n_rows, _WORD_BUCKETS)
    byte_counts = _counts(row_indices, data, n_rows, 256)

    n_bytes = np.diff(offsets)
    n_words = word_counts.sum(axis=1)
    n_lines = byte_counts[:, ord("\n")] + 1
    compressed_sizes = np.array(
        [len(zlib.compress(text, 1)) for text in chunk["text"].to_pylist()]
    )
    layout_features = [
        2 * np.log2(n_words + 1),
        2 * np.log2(n_lines),
        2 * np.log2(n_words / n_lines + 1),
        8 * np.log2((n_bytes + 1) / (n_words + 1)),
        6 * np.log2(compressed_sizes / (n_bytes + 1)),
    ]
    column_hashes = chunk["properties"].flatten().to_numpy().reshape(n_rows, -1)
    properties = np.column_stack(
        [column_hashes, *np.floor(layout_features).astype(np.int64)]
    ).view(np.uint64)
    property_seeds = mix64(np.arange(properties.shape[1], dtype=np.uint64))
    metadata = np.zeros((n_rows, FEATURE_DIMS["metadata"]), np.uint8)
    feature_indices = mix64(properties + property_seeds) % FEATURE_DIMS["metadata"]
    np.put_along_axis(
        metadata, feature_indices.view(np.int64), _QUANTIZATION_SCALE, axis=1
    )
    content = np.hstack(
        [
            _quantize_sqrt_frequencies(word_counts),
            _quantize_sqrt_frequencies(byte_counts),
        ]
    )
    return chunk["doc_id"], chunk["key"], pack_matrix(content), pack_matrix(metadata)


def extract_views(
    docs: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize both feature views of every row, for use by `co_train` and `score`.

    Numeric `metadata` columns are binned by magnitude. All other values, including null, are
    treated as categorical. Null text is treated as empty, and long texts are not truncated.
    """

    def hash_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return xxhash64(rint(asinh(name)))
        return xxhash64(col(name).cast("string"))

    properties = (
        array(*map(hash_category, metadata)).cast("array<long>").alias("properties")
    )
    key = xxhash64(columns.doc_ref(), properties).alias("key")
    inputs = docs.select(columns.doc_id(), key, properties, columns.text_bytes())
    schema = "doc_id long, key long, content binary, metadata binary"
    return materialize(map_chunks(inputs, _extract_features, schema), "views")


def _predict_view_logits(views: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            logits = [
                models[v].logits(unpack_matrix(batch[v], FEATURE_DIMS[v]))
                for v in FEATURE_DIMS
            ]
            yield batch["doc_id"], batch["key"], *logits

    return map_batches(
        views, predict_batches, "doc_id long, key long, content double, metadata double"
    )


def _collect_features(views: DataFrame, selected_keys: DataFrame) -> pa.Table:
    """Collect the features for a bounded set of keys, in deterministic order."""
    matched = views.drop("doc_id").join(broadcast(selected_keys), "key")
    table = first_per_key(matched, selected_keys.columns, "content").toArrow()
    return table.sort_by([(name, "ascending") for name in selected_keys.columns])


def _to_training_arrays(table: pa.Table, view: str) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack_matrix(table[view].combine_chunks(), FEATURE_DIMS[view]),
        table["good"].to_numpy(),
    )


def _select_pseudo_labels(
    logits: DataFrame, positive_rate: float, config: CoTrainingConfig
) -> DataFrame:
    """Return the keys and pseudo-labels of each `teacher` view's most confident predictions."""
    predictions = [
        struct(lit(v).alias("teacher"), col(v).alias("logit")) for v in FEATURE_DIMS
    ]
    logit_threshold = float(np.log(config.min_confidence / (1 - config.min_confidence)))
    candidates = (
        logits.select("key", inline(array(*predictions)))
        .where(F.abs("logit") >= logit_threshold)
        .withColumns(
            {"good": col("logit") > 0, "salt": pmod("key", lit(_VOTE_SALT_BUCKETS))}
        )
    )
    confidence_order = [F.abs("logit").desc(), "key"]
    for group_cols in (["teacher", "good", "salt"], ["teacher", "good"]):
        candidates = top_per_key(
            candidates, group_cols, confidence_order, config.per_round, "place"
        )
    quota = (
        when(col("good"), positive_rate).otherwise(1 - positive_rate) * config.per_round
    )
    return candidates.where(col("place") <= quota).select("key", "teacher", "good")


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train both classifiers on `labels` and on each other's pseudo-labels.

    Labels are resolved by `get_consistent_labels`. Training rows are deduplicated, and confidence
    ties are broken by hash. If the sampled labels do not include both classes, the result is a
    constant model that predicts the smoothed positive rate.
    """
    labelled = (
        views.select("doc_id", "key")
        .distinct()
        .join(get_consistent_labels(labels), "doc_id")
    )
    labelled = materialize(labelled.drop("doc_id"), "labelled")
    sample = _collect_features(
        views, labelled.orderBy("key").limit(config.max_labelled)
    )
    is_good = sample["good"].to_numpy()
    positive_rate = float((is_good.sum() + 1) / (len(is_good) + 2))
    prior = float(np.log(positive_rate / (1 - positive_rate)))
    if is_good.all() or not is_good.any():
        constant_models = {
            view: LinearModel(np.zeros(dim), prior)
            for view, dim in FEATURE_DIMS.items()
        }
        return QualityModel(constant_models, prior, dict.fromkeys(FEATURE_DIMS, 0))

    is_holdout = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % 4 == 0
    train_sets = {
        view: [_to_training_arrays(sample.filter(~is_holdout), view)]
        for view in FEATURE_DIMS
    }

    def fit_view(view: str) -> LinearModel:
        model = logistic.fit(
            *map(np.concatenate, zip(*train_sets[view])), _RIDGE_PENALTIES[view]
        )
        return logistic.calibrate(
            model, *_to_training_arrays(sample.filter(is_holdout), view)
        )

    models = {view: fit_view(view) for view in FEATURE_DIMS}
    labelled_keys = labelled.select("key")
    for _ in range(config.rounds):
        unlabelled = _predict_view_logits(views, models).join(
            labelled_keys, "key", "left_anti"
        )
        pseudo_labels = materialize(
            _select_pseudo_labels(unlabelled, positive_rate, config), "pseudo-labels"
        )
        new_examples = _collect_features(views, pseudo_labels)
        if not len(new_examples):
            break
        teachers = new_examples["teacher"].to_numpy()
        for teacher, student in _OTHER_VIEW.items():
            train_sets[student].append(
                _to_training_arrays(new_examples.filter(teachers == teacher), student)
            )
        models = {view: fit_view(view) for view in FEATURE_DIMS}
        labelled_keys = labelled_keys.union(pseudo_labels.select("key"))
    pseudo_label_counts = {
        view: sum(len(targets) for _, targets in train_sets[view][1:])
        for view in FEATURE_DIMS
    }
    return QualityModel(models, prior, pseudo_label_counts)


def score(views: DataFrame, model: QualityModel, min_score: float = 0.5) -> DataFrame:
    """Return doc_id, score, kept, content_score and metadata_score for each input row.

    Scores are the probability that a document is good, and `min_score` is inclusive. Null and
    duplicate ids are passed through. Empty input returns an empty result.
    """

    def sigmoid(logit: Column) -> Column:
        return (1 + tanh(logit / 2)) / 2

    combined_score = sigmoid(col("content") + col("metadata") - model.prior)
    return _predict_view_logits(views, model.views).select(
        "doc_id",
        combined_score.alias("score"),
        (combined_score >= min_score).alias("kept"),
        *(sigmoid(col(view)).alias(f"{view}_score") for view in FEATURE_DIMS),
    )
