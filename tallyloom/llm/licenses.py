"""Detect licenses in a file tree using only DataFrame functions.

License notices and full license files are matched against templates by cosine similarity of
sparse TF-IDF vectors. A file without its own notice inherits the license of the nearest enclosing
folder that contains a license file.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from heapq import nlargest
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    ln,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyloom.functions.evaluation import prevent_inlining_all, prevent_inlining
from tallyloom.storage import (
    materialize_lookup_table,
    materialize,
    materialize_with_metric,
)

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w-]+(?:\.\d+)*)?"
    r"(?:\.(?:txt|md|rst|html?|lesser|lib))?$"
)
COSINE_DIGITS = 6
# A line is license-like if more than this fraction of its terms appear in the templates.
KNOWN_WORD_FRACTION = 2 / 3
# Shorter words are too common to be good cues, so bigrams containing them are preferred.
DISTINCTIVE_WORD_LENGTH = 6
# Templates with this many terms share words with any prose, so multiple cues are required.
LONG_TEMPLATE_TERMS = 500
LONG_TEMPLATE_CUES = 8
# Stop words rank last as cues. This list affects prefilter selectivity, not what can match.
_STOP_WORDS = frozenset(
    "a an and any are as at be been but by for from has have if in is it its no not of on only or "
    "so than that the their then these they this to was were when which will with you your".split()
)


def _normalise_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        _normalise_spelling(text), lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)?"), 0
    )


def _unigrams_and_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return concat(words, array_compact(bigrams))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def _build_cue_pattern(cues: Iterable[str]) -> str:
    """Build a regex that captures any cue term, using a lookahead because cues may overlap."""

    def build_alternation(suffixes: list[str], depth: int) -> str:
        # Group cues by common prefix so that few alternatives are tried at each position.
        if depth == 0 or not suffixes:
            return "|".join(
                suffix.replace(" ", r"[^\p{L}\p{N}]*+") for suffix in suffixes
            )
        groups = groupby(suffixes, lambda suffix: suffix[:1])
        return "|".join(
            f"{build_alternation([prefix], 0)}(?:{build_alternation([suffix[1:] for suffix in group], depth - 1)})"
            for prefix, group in groups
        )

    boundary = r"(?!(?<=\p{L})\p{L})"
    return f"{boundary}(?=({build_alternation(sorted(cues), 3) or '(?!)'}){boundary})"


def _content_word_length(word: str) -> int:
    return 0 if word in _STOP_WORDS else len(word)


def _select_cue_terms(
    squared_weights: Mapping[str, float], min_cosine_sq: float, min_cues: int
) -> set[str]:
    """Select cues so that covering `min_cosine_sq` of a template's weight requires `min_cues` of them.

    Any selection order is correct. Long words are preferred because they are rare in other texts.
    Return an empty set if fewer than `min_cues` words can reach the threshold.
    """
    cue_weights = defaultdict(float)
    for term, squared_weight in sorted(squared_weights.items()):
        word = max(term.split(), key=_content_word_length)
        # Use only unigrams when cues are counted, so that no two start at the same position.
        cue_weights[
            word if len(word) >= DISTINCTIVE_WORD_LENGTH or min_cues > 1 else term
        ] += squared_weight

    def sort_key(cue: str) -> tuple:
        word_length = max(map(_content_word_length, cue.split()))
        is_short_word = " " not in cue and word_length < DISTINCTIVE_WORD_LENGTH
        return word_length == 0, is_short_word, -word_length, -cue_weights[cue], cue

    cues = set()
    top_weights = []
    remaining_weight = sum(cue_weights.values())
    for cue in sorted(cue_weights, key=sort_key):
        if remaining_weight + sum(top_weights) < min_cosine_sq:
            break
        cues.add(cue)
        remaining_weight -= cue_weights[cue]
        top_weights = nlargest(min_cues - 1, [*top_weights, cue_weights[cue]])
    return (
        cues
        if min_cues == 1 or remaining_weight + sum(top_weights) < min_cosine_sq
        else set()
    )


def _term_weights(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram `term` in a `passage`."""
    return (
        passages.select(
            *keys, prevent_inlining(_tokenize(col("passage"))).alias("words")
        )
        .select(*keys, explode(_unigrams_and_bigrams(col("words"))).alias("term"))
        .groupBy(*keys, xxhash64("term").alias("term"))
        .agg((1 + ln(count("*"))).alias("tf"))
    )


class _TemplateIndex:
    """Materialized template texts (`wordings`) and their L2-normalized TF-IDF `vectors`."""

    def __init__(self, templates: DataFrame):
        unique_templates = (
            templates.select("license", col("text").alias("passage"))
            .dropna()
            .distinct()
        )
        templates_with_ids = unique_templates.withColumn(
            "template_id", monotonically_increasing_id()
        )
        self.wordings, self.count = materialize_with_metric(
            templates_with_ids, "templates", count("*")
        )
        terms = _term_weights(self.wordings, "template_id", "license")
        terms = materialize(terms, "template-terms")
        self.holders = materialize_lookup_table(
            terms.groupBy("term").count(), "term-holders"
        )
        vectors = self._unit_vectors(terms, "template_id", "usual")
        self.vectors = materialize_lookup_table(vectors, "template-vectors")

    def _unit_vectors(self, terms: DataFrame, key: str, weight_col: str) -> DataFrame:
        idf = 1 + ln((1 + self.count) / (1 + zeroifnull("count")))
        weighted = terms.join(self.holders, "term", "left").withColumn(
            weight_col, col("tf") * idf
        )
        norms = weighted.groupBy(key).agg(
            sqrt(F.sum(col(weight_col) ** 2)).alias("norm")
        )
        normalized = weighted.join(norms, key).withColumn(
            weight_col, col(weight_col) / col("norm")
        )
        return normalized.drop("tf", "count", "norm")

    def nearest(self, passages: DataFrame) -> DataFrame:
        return (
            self._unit_vectors(
                _term_weights(passages, "passage_id"), "passage_id", "own"
            )
            .join(self.vectors, "term")
            .groupBy("passage_id", "template_id", "license")
            .agg(
                F.round(F.sum(col("own") * col("usual")), COSINE_DIGITS).alias("cosine")
            )
            .transform(_select_best_match, "passage_id")
        )


class _Prefilter:
    """Predicates built from template terms that reject only texts that cannot reach `min_cosine`."""

    def __init__(self, index: _TemplateIndex, min_cosine: float):
        self._least_square = max(min_cosine - 10**-COSINE_DIGITS, 0) ** 2
        term_rows = (
            index.wordings.select(
                explode(_unigrams_and_bigrams(_tokenize(col("passage")))).alias("spelt")
            )
            .distinct()
            .select(xxhash64("spelt").alias("term"), "spelt")
            .join(index.vectors, "term")
            .collect()
        )
        squared_weights = defaultdict(dict)
        cues = set()
        long_template_cues = set()
        for row in term_rows:
            squared_weights[row.template_id][row.spelt] = round(row.usual**2, 12)
        for vector in squared_weights.values():
            is_long = len(vector) >= LONG_TEMPLATE_TERMS
            if is_long and (
                selected_cues := _select_cue_terms(
                    vector, self._least_square, LONG_TEMPLATE_CUES
                )
            ):
                long_template_cues |= selected_cues
            else:
                cues |= _select_cue_terms(vector, self._least_square, 1)
        self._cue_pattern = _build_cue_pattern(cues)
        self._long_cue_pattern = _build_cue_pattern(long_template_cues)
        # Build the IN list as SQL to send it to the JVM in one call instead of one call per term.
        term_literals = (
            ", ".join(sorted({f"{row.term}L" for row in term_rows})) or "NULL"
        )
        self._is_known = expr(f"hashed -> hashed IN ({term_literals})")

    def _judge(
        self, text: Column, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        """Apply `predicate` to a text's term hashes and the subset that appears in the templates."""

        def apply_predicate(terms: Column) -> Column:
            known_terms = call_function("filter", terms, self._is_known)
            return _bind_once(known_terms, lambda known: predicate(terms, known))

        terms = _bind_once(_tokenize(text), _unigrams_and_bigrams)
        return _bind_once(
            transform(terms, lambda term: xxhash64(term)), apply_predicate
        )

    def has_cue(self, text: Column) -> Column:
        return _normalise_spelling(text).rlike(self._cue_pattern)

    def has_enough_cues(self, text: Column) -> Column:
        """Check for the required cues. If false, neither the text nor any span of it can match."""
        matched_cues = regexp_extract_all(
            _normalise_spelling(text), lit(self._long_cue_pattern)
        )
        return self.has_cue(text) | (
            size(array_distinct(matched_cues)) >= LONG_TEMPLATE_CUES
        )

    def is_familiar(self, line: Column) -> Column:
        return self._judge(
            line, lambda terms, known: size(known) > KNOWN_WORD_FRACTION * size(terms)
        )

    def may_match(self, passage: Column) -> Column:
        """Check whether known terms can account for enough of the passage's vector norm to match.

        The upper bound assumes that known terms are equally frequent and have the same IDF as
        unknown terms, and that each unknown term occurs once.
        """

        def can_reach_threshold(terms: Column, known: Column) -> Column:
            distinct_known = size(array_distinct(known))
            max_weight = (
                distinct_known * (1 + ln(try_divide(size(known), distinct_known))) ** 2
            )
            return max_weight >= self._least_square * (
                max_weight + size(array_distinct(terms)) - distinct_known
            )

        return self._judge(passage, can_reach_threshold) & self.has_enough_cues(passage)


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each `passage` to its nearest template, returning `passage_id`, `license` and `cosine`.

    IDF is computed from the templates alone, so a result does not depend on the other passages.
    Out-of-vocabulary terms get the highest IDF. Vectors are joined on shared terms only.
    """
    return _TemplateIndex(templates).nearest(passages)


def _select_best_match(matches: DataFrame, key: str, *tie_breaks: Column) -> DataFrame:
    """Select the highest-cosine license per key, breaking ties by ascending `tie_breaks`, then name."""
    sort_key = struct(-zeroifnull("cosine"), *tie_breaks, "license")
    best = min_by(struct("license", "cosine"), sort_key).alias("best")
    return matches.groupBy(key).agg(best).select(key, "best.*")


def _extract_passages(lines: Column) -> Column:
    """Extract candidate notices from an array of (`text`, `has_cue`, `is_familiar`) line structs."""

    def is_near_cue(line: Column, index: Column) -> Column:
        return (
            line.has_cue | get(lines, index - 1).has_cue | get(lines, index + 1).has_cue
        )

    def extract_spans(predicate: Callable[[Column, Column], Column]) -> Column:
        # Excluded lines are replaced with "|", and an empty line ends a paragraph.
        def mask_line(line: Column, index: Column) -> Column:
            return when(
                predicate(line, index) | (line.text == ""), line.text
            ).otherwise("|")

        return _bind_once(
            array_join(transform(lines, mask_line), "\n"),
            lambda text: concat(
                array(text), split(text, r"\|[|\n]*"), split(text, r"(?:\||\n\n)[|\n]*")
            ),
        )

    cue_lines = F.filter(lines, lambda line: line.has_cue).text
    candidates = concat(
        cue_lines,
        array(array_join(cue_lines, " ")),
        extract_spans(lambda line, index: line.is_familiar | is_near_cue(line, index)),
        extract_spans(lambda line, index: line.is_familiar),
    )
    cleaned = transform(
        candidates, lambda passage: trim(regexp_replace(passage, r"[|\n]+", " "))
    )
    return array_distinct(cleaned)


def _extract_file_candidates(files: DataFrame, prefilter: _Prefilter) -> DataFrame:
    """Extract each file's path metadata and candidate license passages."""
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(try_element_at(path_parts, lit(-1)), lit("")).rlike(
        LICENSE_FILE_PATTERN
    )
    folder = array_join(
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))), "/"
    )

    def annotate_line(line: Column) -> Column:
        text = when(line.rlike(r"[\p{L}\p{N}]"), replace(line, lit("|"), lit(" ")))
        return struct(
            text.otherwise("").alias("text"),
            prefilter.has_cue(line).alias("has_cue"),
            prefilter.is_familiar(line).alias("is_familiar"),
        )

    candidate_text = when(
        prefilter.has_enough_cues(col("text")), col("text")
    ).otherwise("")
    lines = prevent_inlining(transform(split(candidate_text, "\n"), annotate_line))
    full_text = array_compact(array(when(is_license_file, col("text"))))
    passages = concat(
        F.filter(_extract_passages(col("lines")), prefilter.may_match), full_text
    )
    return files.select("doc_id", "path", "text", lines.alias("lines")).select(
        monotonically_increasing_id().alias("file_id"),
        "doc_id",
        "path",
        folder.alias("folder"),
        is_license_file.alias("is_license_file"),
        array_distinct(passages).alias("passages"),
    )


def _inherited(files: DataFrame, declared_licenses: DataFrame) -> DataFrame:
    """Resolve each folder's license from `origin`, its nearest ancestor (or self) with a license file."""
    licensed_folders = (
        files.filter("is_license_file")
        .join(declared_licenses, "file_id", "left")
        .fillna({"license": UNRECOGNISED})
        .withColumnRenamed("folder", "origin")
        .transform(_select_best_match, "origin")
    )
    path_parts = split("folder", "/")
    ancestors = transform(
        sequence(lit(0), size(path_parts)),
        lambda depth: array_join(F.slice(path_parts, 1, depth), "/"),
    )
    return (
        files.select("folder")
        .distinct()
        .select("folder", posexplode(ancestors).alias("depth", "origin"))
        .join(materialize_lookup_table(licensed_folders, "licensed-folders"), "origin")
        .groupBy("folder")
        .agg(max_by(struct("origin", "license", "cosine"), "depth").alias("nearest"))
        .select("folder", "nearest.*")
        .withColumnsRenamed({"license": "folder_license", "cosine": "folder_cosine"})
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = 0.55
) -> DataFrame:
    """Return the `license`, `cosine`, `basis` and `origin` of each file (`doc_id`, `path`, `text`).

    `templates` has `license` and `text` columns and may contain several templates per license.
    The candidate passages for a file are:

    - Lines containing a cue, anywhere in the file, both individually and concatenated.
    - Spans of license-like lines, which end where code begins.
    - The same spans extended with cue lines and their adjacent lines, because the word that
      distinguishes two licenses may appear on any line.
    - The full text, for license files.

    Spans are matched individually, by paragraph and concatenated. Cues are derived from the
    templates, and a passage is skipped only if it cannot reach `min_cosine`. Passages are
    deduplicated before matching.

    `basis` is `own` if a passage reaches `min_cosine`. Otherwise it is `inherited` (from the folder
    in `origin`) or `none`. An unmatched license file still overrides those in parent folders, and
    its folder is reported as `NOASSERTION`. Within a file, ties go to the longer passage, because a
    license may quote another license's notice. Remaining ties go to the name that sorts first.

    Null or empty text declares no license, and a null path inherits none. Each input row, including
    duplicates, produces one output row, so empty input produces empty output. Other columns are
    ignored.
    """
    index = _TemplateIndex(templates)
    files = materialize(
        _extract_file_candidates(files, _Prefilter(index, min_cosine)), "files"
    )
    passages = files.select("file_id", explode("passages").alias("passage"))
    passages = passages.withColumn("passage_id", md5("passage"))
    matches = index.nearest(passages.select("passage_id", "passage").distinct())
    matches = materialize_lookup_table(
        matches.filter(col("cosine") >= min_cosine), "matches"
    )
    declared_licenses = _select_best_match(
        passages.join(matches, "passage_id"), "file_id", -octet_length("passage")
    )
    declared_licenses = materialize(declared_licenses, "stated")

    has_own_license = col("license").isNotNull()
    basis = (
        when(has_own_license, "own")
        .when(col("origin").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        files.join(declared_licenses, "file_id", "left")
        .join(
            materialize_lookup_table(_inherited(files, declared_licenses), "inherited"),
            "folder",
            "left",
        )
        .select(
            "doc_id",
            "path",
            coalesce("license", "folder_license").alias("license"),
            coalesce("cosine", "folder_cosine").alias("cosine"),
            basis.alias("basis"),
            when(~has_own_license, col("origin")).alias("origin"),
        )
    )
