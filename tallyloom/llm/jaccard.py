"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses both skipping techniques from Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join" (2017): index-level skipping over inverted list blocks (`set_index`), and answer-level
skipping, which derives a set's matches from those of a very similar set (`set_families`).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.set_families import family_key, summarise_set_links
from tallyloom.llm.shingles import distinct_sets, build_candidate_sets
from tallyloom.operators.components import find_connected_components
from tallyloom.storage import (
    materialize_lookup_table,
    materialize,
    materialize_with_metric,
)


def _collapse_equivalent_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Merge equal-sized sets that differ only in unshared shingles and so match the same sets."""
    return (
        sets.groupBy("size", "tokens_key")
        .agg(
            F.min("node").alias("node"),
            F.sum("copies").alias("copies"),
            any_value("tokens").alias("tokens"),
        )
        .withColumn("family", family_key(threshold))
    )


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked set's link count (`links`) and its component's first row (`first`)."""
    numerator, denominator = threshold.as_integer_ratio()
    tokens_key = struct(
        xxhash64("tokens").alias("high"), xxhash64("size", "tokens").alias("low")
    )
    sets = materialize(sets.withColumn("tokens_key", tokens_key), "sets")
    shared_count = size("tokens")
    set_groups, token_count = materialize_with_metric(
        _collapse_equivalent_sets(sets, threshold), "kinds", F.sum(shared_count)
    )
    links = materialize(
        summarise_set_links(set_groups, token_count, threshold), "links"
    )
    edges = links.filter("node != reaches").select(
        greatest("node", "reaches").alias("high"), least("node", "reaches").alias("low")
    )
    matches_within_group = (numerator + denominator) * shared_count.cast(
        "long"
    ) >= 2 * numerator * col("size")
    group_components = (
        set_groups.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(edges).toDF("node", "root"), "node", "left")
        .select(
            "size",
            "tokens_key.*",
            "links",
            when(matches_within_group, col("copies")).alias("twins"),
            coalesce("root", "node").alias("root"),
        )
    )
    link_count = zeroifnull("links") + zeroifnull(col("twins") - col("copies"))
    linked_sets = (
        sets.select("set_key", "own", "copies", "size", "tokens_key.*")
        .join(
            materialize_lookup_table(group_components, "kind-answers"),
            ["size", "high", "low"],
        )
        .select("set_key", "own", "root", link_count.alias("links"))
        .filter("links > 0")
        .transform(materialize, "linked")
    )
    representatives = linked_sets.groupBy("root").agg(F.min("own").alias("first"))
    return linked_sets.join(
        materialize_lookup_table(representatives, "names"), "root"
    ).select("set_key", "first", "links")


def _cluster_documents(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle have a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    documents, candidate_sets = build_candidate_sets(
        docs, shingle_words, exact_threshold
    )
    representative = coalesce("first", "own")
    set_components = (
        distinct_sets(documents)
        .join(_cluster_sets(candidate_sets, exact_threshold), "set_key", "left")
        .select(
            "set_key",
            representative["doc_id"].alias("component_id"),
            representative["text_hash"].alias("first_text_hash"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return documents.join(
        materialize_lookup_table(set_components, "answers"), "set_key", "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": zeroifnull("n_links"),
        }
    )


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    The full `text` is split into words on ASCII whitespace, with A-Z lowercased. A text shorter
    than `shingle_words` words yields one shingle. Two rows are linked if the Jaccard similarity of
    their shingle sets is at least `threshold`. `n_links` is the number of directly linked rows, and
    `component_id` is the smallest id in the row's connected component, or its own id if unlinked.

    Null or blank texts have no shingles or links. Duplicate rows count as copies, while rows that
    only share an id are separate documents. Null ids are ignored when choosing a component id.
    Empty input returns no rows. Other columns are not read.
    """
    clustered = _cluster_documents(docs, threshold, shingle_words)
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`.

    The row with the smallest id is kept, with ties broken arbitrarily. Unlinked rows, including
    all those with null or blank text, are always kept.
    """
    linked_docs = _cluster_documents(docs, threshold, shingle_words).filter(
        "n_links > 0"
    )
    # Ids are not necessarily unique, so the text hash is also part of the row key.
    is_representative = expr("doc_id <=> component_id AND text_hash = first_text_hash")
    dedup_keys = linked_docs.groupBy("doc_id", "text_hash").agg(
        count_if(is_representative).alias("firsts")
    )
    dedup_keys = materialize_lookup_table(dedup_keys.filter("firsts != 1"), "verdicts")
    join_condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    joined = docs.select(struct("*").alias("row")).join(
        dedup_keys, join_condition, "left"
    )
    deduplicated = joined.filter("firsts IS NULL")
    if not dedup_keys.filter("firsts > 1").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("firsts > 1").dropDuplicates(["doc_id", "text_hash"])
        )
    return deduplicated.select("row.*")
