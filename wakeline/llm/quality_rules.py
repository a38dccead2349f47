"""Rule-based quality filtering with a bounded false rejection rate. Uses only Spark SQL functions.

Two fixed base rules reject short and repetitive texts. The cutoffs of the other rules tighten
together over a sequence of strictness levels. In each stratum, a level is *certified* if an exact
binomial test on the labelled good documents shows that its false rejection rate is at most
`max_false_rejection`. Fixed-sequence testing stops at the first failure and needs no correction
across levels. A Bonferroni correction is applied across strata, so the bounds of all certified
levels hold simultaneously (Learn then Test; Angelopoulos et al., 2021). The certified level with
the fewest errors on the labelled data is selected.

Nothing else is fitted to the labels, so all of them serve as the holdout. The bound applies to
documents that pass the base rules, and assumes that the labelled ones are a random sample.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.llm import columns
from wakeline.llm.columns import eval_once
from wakeline.llm.labels import get_consistent_labels
from wakeline.operators.hot_keys import salted_join
from wakeline.operators.sieve import sieve
from wakeline.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Broadcast the levels for up to this many strata. Above that, a salted join gives the same result.
MAX_BROADCAST_STRATA = 100_000

BASE_COUNTS_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT serial, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS gram
    FROM numbered WINDOW w AS (PARTITION BY serial ORDER BY place)
), repeated AS (
    SELECT serial, place FROM windows WHERE gram IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY serial, gram) > 1
), covered AS (
    SELECT serial, count(DISTINCT place) AS n
    FROM (SELECT serial, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (serial)
"""


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a text when the ratio of two `text_counts` fields crosses a cutoff.

    The cutoff is linearly interpolated from `lenient` at level 1 to `strict` at the last level.
    It is an upper bound if `strict` is less than `lenient`, and a lower bound otherwise.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=1.0, strict=0.3),
    Rule("long_words", "word_chars", "n_words", lenient=20.0, strict=10.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.0),
    Rule("non_letters", "n_non_letters", "word_chars", lenient=0.8, strict=0.2),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.2),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings that bound the false rejection rate of every stratum at the given `confidence`."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    strata: tuple[str, ...] = ("lang",)
    rules: tuple[Rule, ...] = RULES
    levels: int = 40

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
            )
        if (
            self.levels < 2
            or not self.rules
            or any(r.lenient == r.strict for r in self.rules)
        ):
            raise ValueError("a ladder needs two levels, and rules whose cutoffs move")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = size(words) - 2
    trigrams = transform(
        sequence(lit(0), n_trigrams - 1),
        lambda pos: struct(
            concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), n_trigrams - 1),
            lambda i: sorted_trigrams[i]["words"] == sorted_trigrams[i - 1]["words"],
        )
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *(sorted_trigrams[j]["at"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(positions)))

    return when(
        n_trigrams > 1, eval_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts available to rules. `text` must not be null."""

    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), ""))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_non_letters": count_matching_chars(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    words_expr = regexp_extract_all(text, lit(columns.WORD_PATTERN), 0)
    lines_expr = F.filter(
        split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN)
    )
    return eval_once(
        words_expr,
        lambda words: eval_once(lines_expr, lambda lines: build_counts(words, lines)),
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Compute the exact P(X <= k) for X ~ Binomial(n, p) and k <= n, summing in log space."""

    def add_term(acc: Column, i: Column) -> Column:
        term = acc["term"] + log((n - i + 1) / i) + math.log(p / (1 - p))
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_pmf_zero = n * math.log1p(-p)
    return aggregate(
        array_remove(sequence(lit(0), k), 0),
        struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
        add_term,
        lambda acc: exp(acc["total"]),
    )


def _first_rejecting_level(rule: Rule, n_levels: int) -> Column:
    """Return the first level at which the rule rejects the row, or null if it has no words."""
    ratio = try_divide(col("counts")[rule.count], col("counts")[rule.per])
    strictness = (ratio - rule.lenient) / (rule.strict - rule.lenient)
    return when(strictness < 0, 1).otherwise(floor(strictness * (n_levels - 1)) + 2)


def _texts(docs: DataFrame, config: RiskControl, *extra_cols: Column) -> DataFrame:
    stratum = array(*(col(name).cast("string") for name in config.strata))
    stratum = stratum.cast("array<string>").alias("stratum")
    return docs.select(*extra_cols, columns.doc_id(), stratum, columns.text())


def _with_text_metrics(texts: DataFrame, config: RiskControl) -> DataFrame:
    # Emit the counts from a generator so Spark does not inline them into each filter that uses them.
    with_counts = texts.withColumn("counts", explode(array(text_counts(col("text")))))
    n_words = col("counts.n_words")
    n_repeats = col("counts.n_repeat_words")
    rejecting_levels = [
        _first_rejecting_level(rule, config.levels) for rule in config.rules
    ]
    return with_counts.drop("text").withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
            "rejected_from": least(*rejecting_levels, lit(config.levels + 1)),
        }
    )


def compute_text_metrics(docs: DataFrame, config: RiskControl) -> DataFrame:
    """Materialize each row's doc_id, stratum, counts, base_failed and first rejecting level."""
    return materialize(_with_text_metrics(_texts(docs, config), config), "text-counts")


def calibrate(metrics: DataFrame, labels: DataFrame, config: RiskControl) -> DataFrame:
    """Return each stratum's best certified level, if any, with its cutoffs and test statistics."""
    is_good = col("good")
    histograms = (
        metrics.where(~col("base_failed"))
        .select("doc_id", "stratum", "rejected_from")
        .distinct()
        .join(get_consistent_labels(labels), "doc_id")
        .groupBy("stratum", "rejected_from")
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
        .groupBy("stratum")
        .agg(
            F.sum("good").alias("n_good"),
            collect_list(struct("rejected_from", "good", "bad")).alias("bins"),
        )
    )
    histograms = materialize(histograms, "labelled-levels")
    significance = (1 - config.confidence) / max(histograms.count(), 1)

    def count_rejected(label: str) -> Column:
        rejected_bins = F.filter(
            "bins", lambda bucket: bucket["rejected_from"] <= col("level")
        )
        return aggregate(
            rejected_bins, lit(0).cast("long"), lambda acc, bucket: acc + bucket[label]
        )

    k = col("good_rejected")
    n = col("n_good")
    max_risk = config.max_false_rejection
    # Skip the CDF when k is above the mean: the p-value exceeds 0.5, so the test always fails.
    p_value = when(k <= n * max_risk, binomial_cdf(k, n, max_risk)).otherwise(1.0)
    cumulative_window = Window.partitionBy("stratum").orderBy("level")
    ranking_window = Window.partitionBy("stratum").orderBy(
        k - col("bad_rejected"), desc("level")
    )
    strictness = (col("level") - 1) / (config.levels - 1)
    cutoffs = [
        (strictness * (r.strict - r.lenient) + r.lenient).alias(r.name)
        for r in config.rules
    ]
    return (
        histograms.withColumn("level", explode(sequence(lit(1), lit(config.levels))))
        .withColumns(
            {
                "good_rejected": count_rejected("good"),
                "bad_rejected": count_rejected("bad"),
            }
        )
        .withColumn("p_value", F.max(p_value).over(cumulative_window))
        .where(col("p_value") <= significance)
        .withColumn("choice", row_number().over(ranking_window))
        .where("choice = 1")
        .withColumn("cutoffs", struct(*cutoffs))
        .drop("bins", "choice")
    )


def _with_verdicts(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    levels = materialize(calibration.select("stratum", "level"), "levels")
    if levels.count() <= MAX_BROADCAST_STRATA:
        joined = metrics.join(broadcast(levels), "stratum", "left")
    else:
        joined = salted_join(metrics, levels, "stratum", spread_by="doc_id", how="left")
    passes_rules = ~col("base_failed") & (col("rejected_from") > col("level"))
    return joined.withColumn("level", zeroifnull("level")).withColumn(
        "kept", passes_rules
    )


def apply_rules(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return doc_id, the base counts, base_failed, kept, level and failed_rules for each input row.

    `labels` has doc_id and quality columns and is resolved by `get_consistent_labels`. A stratum
    with too few good labels to certify any level gets level 0, where only the base rules apply.
    Null is a valid stratum. Null or empty text has no words and fails the base rules, and long
    texts are not truncated. Duplicate rows get the same verdict and count once in calibration.
    Rows with a null id are evaluated but never match a label. Ties between levels go to the
    strictest. Empty input returns an empty result.
    """
    failed_rules = [
        when(_first_rejecting_level(rule, config.levels) <= col("level"), rule.name)
        for rule in config.rules
    ]
    base_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = compute_text_metrics(docs, config)
    return _with_verdicts(metrics, calibrate(metrics, labels, config)).select(
        "doc_id",
        *(f"counts.{name}" for name in base_counts),
        *("base_failed", "kept", "level"),
        concat_ws(",", *failed_rules).alias("failed_rules"),
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that pass `apply_rules`, with all their original columns.

    One scan computes metrics on the labelled texts for calibration, and a second evaluates every
    row map-side. No text is shuffled or written to a scratch table.
    """
    labelled = sieve(_texts(docs, config), labels.select(columns.doc_id()), "doc_id")
    calibration = calibrate(_with_text_metrics(labelled, config), labels, config)
    metrics = _with_text_metrics(_texts(docs, config, columns.pack_row()), config)
    return _with_verdicts(metrics, calibration).where("kept").select("row.*")
