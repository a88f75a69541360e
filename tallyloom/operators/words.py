"""Word counts and the reports built on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    ln,
    spark_partition_id,
)

from tallyloom.functions.text import UNICODE_WORD, PrefixRules, prefix_label, words
from tallyloom.operators.ranking import top_per_group
from tallyloom.storage import materialize_lookup_table, materialize

# (prefix, label) pairs for the report on words that start with "a" or "b".
LETTER_RULES = (("a", "StartwithA_key"), ("b", "StartwithB_key"))

# Sketch counters per reportable word. Keeps the count error below a fifth of the threshold.
COUNTERS_PER_REPORTED_WORD = 20

# Number of intermediate merge groups, so that no single task receives every partial sketch.
SKETCH_MERGERS = 512


def occurrences(
    lines: DataFrame, *keys: str, text: str = "line", pattern: str = UNICODE_WORD
) -> DataFrame:
    """Tokenize the `text` column into one row per `word`, keeping the key columns."""
    return lines.select(*keys, explode(words(text, pattern)).alias("word"))


def count_words(
    lines: DataFrame, *keys: str, text: str = "line", pattern: str = UNICODE_WORD
) -> DataFrame:
    """Compute a case-sensitive `word_count` by `keys` and word, on batch or streaming input."""
    tokens = occurrences(lines, *keys, text=text, pattern=pattern)
    return tokens.groupBy(*keys, "word").agg(count("*").alias("word_count"))


def label_words(counts: DataFrame, rules: PrefixRules = LETTER_RULES) -> DataFrame:
    """Add the `label` of the matching prefix rule and drop unmatched words."""
    return counts.withColumn("label", prefix_label("word", rules)).filter(
        isnotnull("label")
    )


def prefix_totals(counts: DataFrame, rules: PrefixRules = LETTER_RULES) -> DataFrame:
    """Sum word counts into a `total` per prefix label."""
    return (
        label_words(counts, rules)
        .groupBy("label")
        .agg(F.sum("word_count").alias("total"))
    )


def top_words(counts: DataFrame, group_col: str, places: int) -> DataFrame:
    """Return each group's most frequent words, with their cumulative share of its word count."""
    group_totals = counts.groupBy(group_col).agg(F.sum("word_count").alias("all_words"))
    cumulative_count = F.sum("word_count").over(
        Window.partitionBy(group_col).orderBy("place")
    )
    return (
        top_per_group(counts, [group_col], [desc("word_count"), "word"], places)
        .join(group_totals, group_col)
        .withColumn("coverage", cumulative_count / col("all_words"))
        .select(group_col, "place", "word", "word_count", "coverage")
    )


def build_inverted_index(lines: DataFrame, file_col: str) -> DataFrame:
    """Return `occurrences`, `first_line`, `file_count` and `weight` for each word in each file.

    The weight is TF-IDF: (occurrences / words in the file) * ln(total files / files containing
    the word). Files without words count toward the total.
    """
    tokens = lines.select(
        file_col, "line_no", explode_outer(words("line")).alias("word")
    )
    postings = materialize(
        tokens.groupBy("word", file_col).agg(
            count("word").alias("occurrences"), F.min("line_no").alias("first_line")
        ),
        "postings",
    )
    doc_lengths = materialize_lookup_table(
        postings.groupBy(file_col).agg(F.sum("occurrences").alias("size")), "files"
    )
    doc_frequencies = materialize_lookup_table(
        postings.groupBy("word").agg(count("*").alias("file_count")), "words"
    )
    tf_idf = (
        col("occurrences") / col("size") * ln(doc_lengths.count() / col("file_count"))
    )
    return (
        postings.join(doc_frequencies, "word")
        .join(doc_lengths, file_col)
        .select(*postings.columns, "file_count", tf_idf.alias("weight"))
    )


def frequent_words(lines: DataFrame, one_in: int) -> DataFrame:
    """Find words with relative frequency of at least 1 / `one_in`, using a bounded top-k sketch.

    Counts are never underestimated, so there are no false negatives. Words just below the
    threshold may appear as false positives.
    """
    sketch = expr(
        f"approx_top_k_accumulate(word, {COUNTERS_PER_REPORTED_WORD * one_in:d})"
    )
    top_k = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * one_in:d})")
    return (
        occurrences(
            lines.withColumn("merger", spark_partition_id() % SKETCH_MERGERS), "merger"
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("words"))
        .agg(top_k.alias("top"), F.sum("words").alias("total_words"))
        .select(inline("top").alias("word", "approx_count"), "total_words")
        .filter(col("approx_count") * one_in >= col("total_words"))
    )
