"""Quality filters that reject documents that are outliers for their language.

Each document has two histograms, one over character classes and one over its language's common
words. Both are compared with the language's reference using the Jensen-Shannon distance. Languages
with too few texts for a reference are checked on characters only, against a pooled reference.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    percentile,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    representative_indices,
    positions_within_rows,
    concat_ranges,
    row_sums,
    find_run_offsets,
    to_lists,
)
from tallyloom.llm.texts import (
    CHARACTER_CLASSES,
    SPACE,
    ByteSpans,
    TextBuffer,
    apply_text_udf,
    extract_terms,
    sanitize_text,
    with_text_columns,
)
from tallyloom.operators.ranking import top_per_group
from tallyloom.storage import materialize, short_lived_scratch

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
TOP_TERMS_PER_TEXT = 10
COMMON_WORD_BUCKETS = 12
MAX_COMMON_WORD_BYTES = 32
HISTOGRAM_SCALE = 2000
# Sentinel key for the reference pooled over all texts; it cannot collide with a language name.
POOLED_LANGUAGE = None

SIGNAL_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, char_distance double,
    word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `add_quality_signals`. Distances range from 0 (identical) to 1 (disjoint).

    Histograms with fewer than `min_chars` characters or `min_terms` words are skipped. For the
    rest, the squared threshold is raised by `noise_margin` times the divergence expected from
    sampling noise at that text length, so that short documents are not rejected for being short.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.28
    min_chars: int = 200
    min_terms: int = 80
    noise_margin: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over `CHARACTER_CLASSES` and common words (plus an "other" bin)."""

    char_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


def jensen_shannon_distance(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between each row of `counts` and `reference`."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.asarray(reference) / sum(reference)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _factorize_per_text(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (text, hash) pairs, returning the codes and the count of each code."""
    codes, _ = pd.factorize(hashes + rows.view(np.uint64))
    return codes, np.bincount(codes)


def _count_duplicate_lines(texts: TextBuffer, words: ByteSpans) -> np.ndarray:
    lines = texts.lines()
    has_words = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    rows = lines.rows[has_words]
    codes, counts = _factorize_per_text(lines.hashes()[has_words], rows)
    return np.bincount(
        np.delete(rows, representative_indices(codes, len(counts))),
        minlength=len(texts),
    )


def _count_repeated_words(words: ByteSpans) -> np.ndarray:
    hashes, rows = words.hashes(), words.rows
    ngram_starts = np.flatnonzero(
        rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = hashes[ngram_starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + hashes[ngram_starts + offset]
    codes, counts = _factorize_per_text(ngram_hashes, rows[ngram_starts])
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[ngram_starts[counts[codes] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return row_sums(is_repeated, words.offsets)


def _base_signals(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = texts.words()
    is_symbol = texts.translate(bytes(code in SYMBOLS for code in range(256))).view(
        bool
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(
            texts.in_word & (texts.data & 0xC0 != 0x80), texts.offsets
        ),
        "n_symbols": row_sums(is_symbol, texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _char_histograms(texts: TextBuffer) -> np.ndarray:
    classes = texts.classes()
    counts = [
        row_sums(classes == class_id, texts.offsets)
        for class_id in range(len(CHARACTER_CLASSES))
    ]
    # Exclude the newline separator that follows each text.
    counts[SPACE] -= 1
    return np.column_stack(counts)


@dataclass(frozen=True)
class _WordCounts:
    """Total word counts per text and a sparse term-document matrix of common words."""

    totals: np.ndarray
    cells: np.ndarray
    values: np.ndarray


class _CommonWordCounter:
    """Counts the common words of all languages in a single pass over each text."""

    def __init__(self, words_by_lang: Mapping[str, Sequence[str]]):
        self.languages = pa.array(list(words_by_lang), pa.string())
        words = TextBuffer(
            pa.array(map(" ".join, words_by_lang.values()), pa.string())
        ).words()
        codes, unique_hashes = pd.factorize(words.hashes())
        self._index = pd.Index(unique_hashes)
        self._bins = np.split(codes, words.offsets[1:-1])

    def language_numbers(self, langs: pa.Array) -> np.ndarray:
        return pc.index_in(langs, self.languages).fill_null(-1).to_numpy()

    def count(self, column: pa.Array) -> _WordCounts:
        terms = extract_terms(column)
        bins = self._index.get_indexer(terms.hashes())
        cells = (bins * len(column) + terms.rows)[bins >= 0]
        return _WordCounts(
            np.diff(terms.offsets), *np.unique(cells, return_counts=True)
        )

    def histograms(self, counts: _WordCounts, lang_id: int) -> np.ndarray:
        bins = self._bins[lang_id]
        text_count = len(counts.totals)
        starts, ends = np.searchsorted(
            counts.cells, [bins * text_count, (bins + 1) * text_count]
        )
        indices = concat_ranges(starts, ends - starts)
        columns = np.arange(len(bins)).repeat(ends - starts)
        common_counts = np.zeros((text_count, len(bins)), np.int64)
        common_counts[counts.cells[indices] % text_count, columns] = counts.values[
            indices
        ]
        return np.column_stack(
            [common_counts, counts.totals - common_counts.sum(axis=1)]
        )


def _most_repeated_terms(column: pa.Array) -> pa.Array:
    terms = extract_terms(column)
    hashes = terms.hashes()
    codes, counts = _factorize_per_text(hashes, terms.rows)
    indices = representative_indices(codes, len(counts))
    indices = indices[(counts > 1) & (terms.lengths[indices] <= MAX_COMMON_WORD_BYTES)]
    indices = indices[
        np.lexsort((hashes[indices], -counts[codes[indices]], terms.rows[indices]))
    ]
    indices = indices[
        positions_within_rows(find_run_offsets(terms.rows[indices]))
        < TOP_TERMS_PER_TEXT
    ]
    offsets = np.searchsorted(terms.rows[indices], np.arange(len(column) + 1))
    return to_lists(terms.strings(indices), offsets)


def _normalised_histograms(
    common: _CommonWordCounter, column: pa.Array, langs: pa.Array
) -> pa.Array:
    """Return each text's character and (if available) word histograms, scaled to `HISTOGRAM_SCALE`."""
    char_counts = _char_histograms(TextBuffer(column))
    word_counts = common.count(column)
    lang_ids = common.language_numbers(langs)
    profiles = [None] * len(column)
    for lang_id in np.unique(lang_ids):
        rows = np.flatnonzero((lang_ids == lang_id) & (word_counts.totals > 0))
        histograms = [char_counts[rows]]
        if lang_id >= 0:
            histograms.append(common.histograms(word_counts, lang_id)[rows])
        scaled = np.hstack(
            [HISTOGRAM_SCALE * h / h.sum(axis=1, keepdims=True) for h in histograms]
        )
        for row, profile in zip(rows, scaled.round().astype(np.int16), strict=True):
            profiles[row] = profile
    return pa.array(profiles, pa.list_(pa.int16()))


def _profile_distinct_texts(docs: DataFrame, profile) -> DataFrame:
    """Return `lang` and `profile`, deduplicated by language and text hash."""
    profiles = docs.select(
        "lang", xxhash64("text").alias("text_hash"), profile.alias("profile")
    )
    return profiles.distinct().drop("text_hash")


def _select_common_words(
    docs: DataFrame, word_count: int, min_texts: int
) -> dict[str, list[str]]:
    top_terms = apply_text_udf(_most_repeated_terms, "array<string>", sanitize_text())
    profiles = materialize(_profile_distinct_texts(docs, top_terms), "ballots")
    eligible_langs = (
        profiles.groupBy("lang")
        .agg(count_if(size("profile") > 0).alias("texts"))
        .where(col("texts") >= min_texts)
    )
    by_frequency = [desc("count"), "word"]
    common_words = (
        profiles.join(broadcast(eligible_langs), "lang")
        .select("lang", explode("profile").alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("heat", pmod(F.hash("word"), lit(COMMON_WORD_BUCKETS)))
        .transform(top_per_group, ["lang", "heat"], by_frequency, word_count)
        .transform(top_per_group, ["lang"], by_frequency, word_count)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")))
    )
    return dict(sorted(common_words.collect()))


def fit_language_references(
    docs: DataFrame, common_word_count: int = 20, min_texts: int = 10
) -> dict[str | None, LanguageReference]:
    """Fit a reference for each `lang` on all its texts, using two scans and no text shuffle.

    The fit is robust to noisy data: each distinct text has equal weight regardless of length and
    contributes its most repeated words as common-word candidates, and character frequencies are
    medians. A language needs at least `min_texts` contributing texts to get a reference. The
    `POOLED_LANGUAGE` reference covers all texts, with or without a language, and has no common
    words. Rows with no words are ignored, and empty input produces no references.
    """
    lang = col("lang")
    docs = docs.select(lang.cast("string"), "text")
    with short_lived_scratch(docs.sparkSession):
        words_by_lang = _select_common_words(
            docs.where(lang.isNotNull()), common_word_count, min_texts
        )
    docs = docs.withColumn("lang", when(lang.isin(list(words_by_lang)), lang))
    compute_histograms = partial(
        _normalised_histograms, _CommonWordCounter(words_by_lang)
    )
    profile = apply_text_udf(
        compute_histograms, "array<smallint>", sanitize_text(), lang
    )
    bins = (
        _profile_distinct_texts(docs, profile)
        .select("lang", posexplode_outer("profile").alias("bin", "share"))
        .groupBy("lang", "bin", "share")
        .count()
        .withColumn("lang", explode(array_distinct(array(lang, lit(POOLED_LANGUAGE)))))
        .groupBy("lang", "bin")
        .agg(
            (percentile("share", 0.5, col("count")) / HISTOGRAM_SCALE).alias("median"),
            (
                F.sum(col("share") * col("count")) / F.sum("count") / HISTOGRAM_SCALE
            ).alias("mean"),
        )
    )
    bin_stats = {(row.lang, row.bin): row for row in bins.collect()}
    class_count = len(CHARACTER_CLASSES)

    def get_char_shares(language: str | None) -> list[float]:
        return [
            max(bin_stats[language, i].median, 1 / HISTOGRAM_SCALE)
            for i in range(class_count)
        ]

    references = {
        language: LanguageReference(
            get_char_shares(language),
            words,
            [bin_stats[language, class_count + i].mean for i in range(len(words) + 1)],
        )
        for language, words in words_by_lang.items()
    }
    if (POOLED_LANGUAGE, 0) in bin_stats:
        references[POOLED_LANGUAGE] = LanguageReference(
            get_char_shares(POOLED_LANGUAGE), [], [1.0]
        )
    return references


def _compare_histograms(
    histograms: np.ndarray,
    reference: Sequence[float],
    threshold: float,
    min_size: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from `reference` and whether it is an outlier."""
    sizes = histograms.sum(axis=1)
    distances = jensen_shannon_distance(histograms, reference)
    distances[sizes < max(min_size, 1)] = np.nan
    sampling_noise = (len(reference) - 1) / (8 * math.log(2) * np.maximum(sizes, 1))
    return distances, distances**2 > threshold**2 + margin * sampling_noise


def _judge(
    references: Mapping[int, LanguageReference],
    common: _CommonWordCounter,
    rules: QualityRules,
    column: pa.Array,
    langs: pa.Array,
) -> dict:
    texts = TextBuffer(column)
    signals = _base_signals(texts)
    is_repetitive = (
        100 * signals["n_repeat_words"] > rules.max_repeat_percent * signals["n_words"]
    )
    base_failed = (signals["n_words"] < rules.min_words) | is_repetitive

    char_counts = _char_histograms(texts)
    word_counts = common.count(column)
    lang_ids = common.language_numbers(langs)
    is_rare = (lang_ids < 0) & (
        np.asarray(langs.is_valid()) | (len(common.languages) == 0)
    )
    best_lang_ids = np.full(len(texts), -1)
    best_is_outlier = np.zeros(len(texts), bool)
    best_distances = np.full((2, len(texts)), np.nan)
    best_cost = np.full(len(texts), np.inf)
    char_limits = rules.max_char_distance, rules.min_chars, rules.noise_margin
    word_limits = rules.max_word_distance, rules.min_terms, rules.noise_margin
    for lang_id, reference in references.items():
        distances = np.full_like(best_distances, np.nan)
        distances[0], is_outlier = _compare_histograms(
            char_counts, reference.char_shares, *char_limits
        )
        if lang_id >= 0:
            word_histograms = common.histograms(word_counts, lang_id)[~is_rare]
            distances[1, ~is_rare], is_word_outlier = _compare_histograms(
                word_histograms, reference.word_shares, *word_limits
            )
            is_outlier[~is_rare] |= is_word_outlier
        # Prefer a reference that accepts the text, then the text's own language, then the nearest.
        cost = 4 * is_outlier + 2 * (lang_ids != lang_id) + np.nansum(distances, axis=0)
        is_better = (cost < best_cost) & (is_rare | (lang_id >= 0))
        best_lang_ids[is_better], best_is_outlier[is_better] = (
            lang_id,
            is_outlier[is_better],
        )
        best_distances[:, is_better], best_cost[is_better] = (
            distances[:, is_better],
            cost[is_better],
        )
    return signals | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~best_is_outlier,
        "reference_lang": common.languages.take(
            pa.array(best_lang_ids, mask=best_lang_ids < 0)
        ),
        "char_distance": pa.array(best_distances[0], from_pandas=True),
        "word_distance": pa.array(best_distances[1], from_pandas=True),
    }


def add_quality_signals(
    docs: DataFrame,
    references: Mapping[str | None, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the `SIGNAL_SCHEMA` columns, computed from each row's full `text` and its `lang`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    characters in `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words in trigrams that occur more than once. `base_failed` flags
    texts that are too short or too repetitive. A text is `kept` if it passes these rules and
    neither histogram exceeds its distance threshold against `reference_lang`. This is the text's
    own language unless only another language accepts it, as happens with mislabelled texts.

    Null text is treated as empty and fails the length check. A null `lang` is compared against all
    languages. A language without a reference has no known common words, so only its characters are
    checked. It falls back to the `POOLED_LANGUAGE` reference, with a null `reference_lang`, unless
    only a language-specific reference accepts it. The same applies to a null `lang` if no language
    has a reference. Distances for skipped checks are null. Rows are evaluated independently, so
    duplicates are preserved and empty input produces empty output. Other columns are preserved
    unless an added column has the same name.
    """
    references_by_lang = {
        lang: ref for lang, ref in references.items() if lang is not POOLED_LANGUAGE
    }
    word_counter = _CommonWordCounter(
        {lang: ref.common_words for lang, ref in references_by_lang.items()}
    )
    references_by_id = dict(enumerate(references_by_lang.values()))
    if POOLED_LANGUAGE in references:
        references_by_id[-1] = references[POOLED_LANGUAGE]
    compute_signals = partial(_judge, references_by_id, word_counter, rules)
    return with_text_columns(
        docs, compute_signals, SIGNAL_SCHEMA, col("lang").cast("string")
    )
