"""Pipeline stages `(spark, docs, data_dir)` that run the operators with production settings.

Every stage except `tokenize` returns rows of `docs` unmodified and preserves its schema, including
any extra columns regardless of their names. Texts are never truncated, and empty input yields empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, struct

from tallyloom.llm import jaccard, mixing, quality, sentence_pieces, toxicity
from tallyloom.llm.vocabulary import load_vocabulary
from tallyloom.sources.tables import read_table

_SOURCES_BY_DOMAIN = {
    "web": range(8),
    "news": range(8, 12),
    "books": range(12, 16),
    "forums": range(16, 20),
}

MIXTURE_CONFIG = mixing.MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    weights={
        "domain": {"web": 40, "news": 20, "books": 30, "forums": 10},
        "lang": {"en": 45, "de": 15, "fr": 15, "es": 25},
    },
    share=0.8,
    max_epochs=2,
)


def train_severity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.SeverityModel:
    """Train a four-grade severity model on the documents marked toxic or non-toxic in `labels`."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    examples = toxicity.build_labelled_examples(docs, labels)
    return toxicity.fit_severity(toxicity.derive_grades_from_flags(examples))


def _wrap_in_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Nest each row in a `document` struct so operator output cannot overwrite its columns."""
    return docs.select(struct("*").alias("document"), *input_cols)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose probability of being toxic is strictly greater than 0.5.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are kept
    unless all usable labels are toxic. If there are no usable labels, nothing is dropped.
    """
    scored = toxicity.score_severity(
        _wrap_in_struct(docs, "text"), train_severity_model(spark, docs, data_dir)
    )
    return scored.filter("NOT is_toxic").select("document.*")


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language.

    Null and empty texts count as too short. A null language may match any of the other languages.
    Duplicate rows get the same result, and a text exactly at a threshold is kept.
    """
    references = quality.fit_language_references(docs)
    scored = quality.add_quality_signals(
        _wrap_in_struct(docs, "text", "lang"), references
    )
    return scored.filter("kept").select("document.*")


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the lowest id in each cluster.

    Repeated rows count as duplicates. Null ids sort last, and only one row is kept when ids tie.
    Null and empty texts are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents using `MIXTURE_CONFIG`, emitting each once per epoch it is selected in.

    Null and empty texts are never sampled. A null language or source forms its own group with
    weight 1. Duplicate rows are sampled together.
    """
    sampled = mixing.sample_mixture(
        _wrap_in_struct(docs, "doc_id", "text", "lang", "source"), MIXTURE_CONFIG
    )
    return sampled.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and the token count `n_tokens`, one row per input row.

    Both columns overwrite existing columns of the same name and are null when the text is null.
    """
    encoded = sentence_pieces.encode(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", array_size("token_ids").cast("long"))
