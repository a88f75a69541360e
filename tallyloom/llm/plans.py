"""Predefined queries that take `(spark, data_dir)` and apply each operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, lit, xxhash64

from tallyloom.llm import (
    jaccard,
    language,
    language_model,
    mixing,
    nearest,
    quality,
    sentence_pieces,
    stages,
    token_counts,
    toxicity,
)
from tallyloom.llm.vocabulary import load_vocabulary
from tallyloom.session import repartition_if_needed
from tallyloom.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def _is_held_out(fold_count: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % fold_count).eqNullSafe(2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch."""
    mixture = mixing.sample_mixture(
        _read_documents(spark, data_dir, "lang", "source"), stages.MIXTURE_CONFIG
    )
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals, language reference distances and `kept` flag."""
    docs = _read_documents(spark, data_dir, "lang")
    return quality.add_quality_signals(
        docs, quality.fit_language_references(docs)
    ).drop("text", "lang")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group and link count (word 5-grams, Jaccard >= 0.8)."""
    return jaccard.find_near_duplicates(_read_documents(spark, data_dir))


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first : first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens under its most likely unigram segmentation and under BPE."""
    docs = token_counts.count_tokens(
        _read_documents(spark, data_dir), load_vocabulary(as_unigram=True)
    )
    bpe_count = token_counts.token_count(load_vocabulary())
    return docs.select("doc_id", "n_tokens", bpe_count.alias("n_merged_tokens"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", nearest.quantize_embedding(col("embedding")).alias("vector")
    )
    return nearest.search_top_k(
        nearest.build_index(vectors), vectors.filter("vec_id % 50 = 0")
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    vocabulary = load_vocabulary()
    docs = _read_documents(spark, data_dir).withColumn("text_hash", xxhash64("text"))
    decoded_text = sentence_pieces.decode_token_ids(col("token_ids"), vocabulary)
    return sentence_pieces.encode(docs, vocabulary).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (xxhash64(decoded_text) == col("text_hash")).alias("round_trip"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under an n-gram model trained on 6 of 7 folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = language_model.fit_ngram_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3 of 4 folds."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_held_out(4)
    )
    model = language.fit_languages(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on documents in `labels`."""
    docs = _read_documents(spark, data_dir)
    return toxicity.score_severity(
        docs, stages.train_severity_model(spark, docs, data_dir)
    ).drop("text")
