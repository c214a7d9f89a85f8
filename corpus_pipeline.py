"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Every stage except the last returns only the columns of
``documents``. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.llm.columns import store
from vanelake.llm.language import identify_language, train_language_model
from vanelake.llm.mixing import resample
from vanelake.llm.near_duplicates import drop_near_duplicates
from vanelake.llm.queries import (
    build_balanced_mixture,
    pack_with_default_tokenizer,
    read_table,
)
from vanelake.llm.secrets import redacted, scan_secrets

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Slightly below 0.5, so documents that mix two known languages are retained.
MIN_LANGUAGE_SCORE = 0.45

# Mix by downsampling only, to avoid reintroducing duplicates after deduplication.
MIXED_TOKEN_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as any language present in the ``lang`` column.

    Rows whose text is null or has no letters are dropped. Rows with a null ``lang`` may be kept.
    """
    predictions_df = identify_language(docs, train_language_model(docs))
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute ``n_chars``. Rows without secrets are unchanged."""
    redacted_df = scan_secrets(docs).withColumn(
        "text", redacted(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus without replacement to balance languages and sources."""
    labels_df = read_table(spark, sf_dir, "labels")
    mixture_df = build_balanced_mixture(
        docs, labels_df, MIXED_TOKEN_SHARE, max_rate=1.0
    )
    return resample(mixture_df).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_with_default_tokenizer(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
