"""Language identification using a bit-sliced Bloom filter of character n-grams.

The per-language filters share hash functions and are stored as bit slices, so ANDing a few probes
gives a bitmask of all languages that contain an n-gram. Summing each bit over a text gives its hit
count per language. Denser filters have more false positives, so the expected number is subtracted.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from wakeline.llm import columns
from wakeline.llm.batches import Columns, iter_chunks, decoded, map_batches, map_chunks
from wakeline.llm.hashing import GAMMA, mix64
from wakeline.sources.scratch import materialize

UNDETERMINED = "und"
# During counting, the language ID is packed into the low bits of each n-gram hash.
_LANGUAGE_BITS = 9
MAX_LANGUAGES = 2**_LANGUAGE_BITS
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramConfig:
    """N-gram selection thresholds and Bloom filter parameters.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share` and
    at least `min_contrast` times that in any other language. The first threshold caps a filter at
    1 / `min_share` entries. The second excludes quotations and boilerplate, which cause nearly
    every n-gram to appear in every language in a large corpus.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    min_share: float = 5e-6
    min_contrast: float = 0.25
    slot_bits: int = 20
    probes: int = 3


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces.

    Return the code points, the text index of each one, and whether each text contains a letter.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    lengths = np.array([len(text) + 2 for text in texts])
    starts = np.cumsum(lengths) - lengths
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(unique_code_points[-1] + 1, _SPACE, np.uint64)
    is_letter = np.zeros(len(char_map), bool)
    for code_point in unique_code_points.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    characters = char_map[code_points]
    keep_mask = characters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    return (
        characters[keep_mask],
        text_ids[keep_mask],
        np.logical_or.reduceat(is_letter[code_points], starts),
    )


def _hash_ngrams(
    characters: np.ndarray, text_ids: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each n-gram order."""
    hashes = np.zeros(len(characters) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] ^ characters[order - 1 :]) * GAMMA
        if order in orders:
            end_text_ids = text_ids[order - 1 :]
            within_text = text_ids[: len(end_text_ids)] == end_text_ids
            yield hashes[within_text] >> _LANGUAGE_BITS, end_text_ids[within_text]


def _probe_slots(ngrams: np.ndarray, config: NgramConfig) -> Iterator[np.ndarray]:
    for multiplier in mix64(np.arange(config.probes, dtype=np.uint64)) | 1:
        yield (ngrams * multiplier >> 64 - config.slot_bits).view(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """A trained bit-sliced Bloom filter, with languages in descending order of training row count.

    Bit `i % 8` of `masks[i // 8, slot]` belongs to language i.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    profile: NgramConfig


def _count_ngrams(
    labelled_docs: DataFrame, languages: list[str], config: NgramConfig
) -> DataFrame:
    language_to_id = {language: i for i, language in enumerate(languages)}

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[pa.Table]:
        language_ids = np.array(
            [language_to_id[name] for name in chunk["lang"].to_pylist()], np.uint64
        )
        characters, text_ids, _ = _normalize_texts(decoded(chunk["text"]))
        for ngrams, ngram_text_ids in _hash_ngrams(characters, text_ids, config.orders):
            keys, counts = np.unique(
                ngrams << _LANGUAGE_BITS | language_ids[ngram_text_ids],
                return_counts=True,
            )
            yield pa.table({"key": keys, "n": counts})

    def merge_counts(tables: list[pa.Table]) -> Columns:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        keys = totals["key"].to_numpy()
        return keys % MAX_LANGUAGES, keys >> _LANGUAGE_BITS, totals["n_sum"].to_numpy()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.Table] = []
        for chunk in iter_chunks(batches):
            buffer += count_chunk(chunk)
            if sum(map(len, buffer)) > 2**20:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_batches(
        labelled_docs, count_partition, "language int, gram long, n long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, config: NgramConfig = NgramConfig()) -> LanguageFilter:
    """Train a language filter on the `text` and `lang` of all rows with a non-null `lang`.

    Duplicate rows are counted separately, and empty input returns a filter with no languages.
    Exceeding `MAX_LANGUAGES` raises ValueError, which caps the filter at 64 MiB with the default
    config.
    """
    labelled_docs = docs.select(col("lang").cast("string"), columns.text_bytes())
    labelled_docs = labelled_docs.where("lang IS NOT NULL")
    language_counts = (
        labelled_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    counts = materialize(
        _count_ngrams(labelled_docs, languages, config), "ngram-counts"
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    share = col("n") / col("total")
    selected_ngrams = (
        counts.join(broadcast(totals), "language")
        .where(share >= config.min_share)
        .withColumn("top_share", F.max(share).over(Window.partitionBy("gram")))
        .where(share >= col("top_share") * config.min_contrast)
    )

    def build_bit_slice(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**config.slot_bits, bool)
        for slots in _probe_slots(ngrams["gram"].to_numpy().view(np.uint64), config):
            bits[slots] = True
        return pa.table(
            {"language": ngrams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    bit_slices = selected_ngrams.groupBy("language").applyInArrow(
        build_bit_slice, "language int, bits binary"
    )
    masks = np.zeros((-(-len(languages) // 8), 2**config.slot_bits), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language_id, packed in bit_slices.collect():
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[language_id // 8] |= bits << language_id % 8
        fp_rates[language_id] = bits.mean() ** config.probes
    return LanguageFilter(tuple(languages), masks, fp_rates, config)


def _count_hits(
    texts: list[str], masks: np.ndarray, config: NgramConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's hits per language, its n-gram count, and whether it contains a letter."""
    characters, text_ids, has_letter = _normalize_texts(texts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    hits = np.zeros((len(texts), len(masks), 8))
    ngram_counts = np.zeros(len(texts))
    for ngrams, ngram_text_ids in _hash_ngrams(characters, text_ids, config.orders):
        probes = list(_probe_slots(ngrams, config))
        ngram_counts += np.bincount(ngram_text_ids, minlength=len(texts))
        for byte_index, table in enumerate(masks):
            hit_masks = np.bitwise_and.reduce([table[slots] for slots in probes])
            mask_counts = np.bincount(
                ngram_text_ids << 8 | hit_masks, minlength=256 * len(texts)
            )
            hits[:, byte_index] += mask_counts.reshape(-1, 256) @ byte_to_bits
    return hits.reshape(len(texts), -1), ngram_counts, has_letter


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return doc_id, lang_pred and score for each input row, based only on its full text.

    The score is the predicted language's share of all corrected hits. Texts that are null or have
    no letters get `und` with score 0, as do all texts if the model has no languages. Ties,
    including at zero hits, go to the language with the most training rows. Null and duplicate IDs
    are passed through, and empty input returns an empty result.
    """
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(model.masks)
    languages = model.languages
    fp_rates = model.false_positive_rates
    config = model.profile

    def predict(chunk: pa.RecordBatch) -> Columns:
        if not languages:
            return chunk["doc_id"], [UNDETERMINED] * len(chunk), np.zeros(len(chunk))
        hits, ngram_counts, has_letter = _count_hits(
            decoded(chunk["text"]), broadcast_masks.value, config
        )
        excess_hits = hits[:, : len(languages)] - ngram_counts[:, None] * fp_rates
        corrected_hits = np.maximum(excess_hits, 0) / np.maximum(1 - fp_rates, 1e-9)
        scores = corrected_hits.max(axis=1) / np.maximum(
            corrected_hits.sum(axis=1), 1e-9
        )
        predictions = np.array(languages, object)[corrected_hits.argmax(axis=1)]
        return (
            chunk["doc_id"],
            np.where(has_letter, predictions, UNDETERMINED),
            scores * has_letter,
        )

    texts = docs.select(columns.doc_id(), columns.text_bytes())
    return map_chunks(texts, predict, "doc_id long, lang_pred string, score double")
