"""Predefined queries that run the corpus operators on a data directory with default settings.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as
``NAME.parquet``. Each query returns a compact report with digests in place of long texts, so
results are cheap to store and compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.llm.chat import format_conversations, extract_loss_texts, parse_turns
from vanelake.llm.columns import text_or_empty
from vanelake.llm.domains import train_domain_classifier
from vanelake.llm.labelled import sample_labelled_documents
from vanelake.llm.language import identify_language, train_language_model
from vanelake.llm.mixing import MixtureConfig, find_dominant_sources, mix_documents
from vanelake.llm.near_duplicates import group_near_duplicates
from vanelake.llm.packing import pack_documents
from vanelake.llm.quality import apply_quality_rules
from vanelake.llm.repeated_passages import remove_repeated_passages
from vanelake.llm.search import quantize_embedding, top_k_search
from vanelake.llm.secrets import SECRET_PATTERNS, scan_secrets
from vanelake.llm.toxicity import score_toxicity, train_toxicity_model
from vanelake.sources import datasets

TOKENIZER = "word_bpe_49k.json"
QUERY_SAMPLE_INTERVAL = 50

LOW_QUALITY = "low_quality"
LOW_QUALITY_DISCOUNT = 0.1
MAX_SOURCE_SHARE = 0.2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(datasets.path(data_dir, name))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, removed line counts, and whether it is kept."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate for a balanced mixture the same size as the corpus."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return build_balanced_mixture(docs, labels, token_share=1.0, max_rate=4.0).select(
        "doc_id", "source", "n_tokens", "domain", "posteriors", "rate", "n_copies"
    )


def build_balanced_mixture(
    docs: DataFrame,
    labels: DataFrame,
    token_share: float,
    max_rate: float,
    max_rows: int = 20_000,
) -> DataFrame:
    """Upsample low-resource languages, downsample low-quality text and cap dominant sources.

    The domain classifier is trained on at most ``max_rows`` documents with a ``quality`` in
    ``labels``. There is one domain per ``lang`` for high-quality text and one for all low-quality
    text. Each domain is weighted by the square root of its share, and the low-quality domain is
    discounted. Sources with more than 20% of the text are capped at 20%.
    """
    domain = F.when(F.col("quality") > 0, F.col("lang").cast("string")).otherwise(
        LOW_QUALITY
    )
    sample = sample_labelled_documents(docs, labels, "quality", max_rows, "lang")
    classifier = train_domain_classifier(sample.withColumn("domain", domain))
    weights = {
        name: prior**0.5 * (LOW_QUALITY_DISCOUNT if name == LOW_QUALITY else 1)
        for name, prior in classifier.priors.items()
    }
    source_shares = dict.fromkeys(
        find_dominant_sources(docs, MAX_SOURCE_SHARE), MAX_SOURCE_SHARE
    )
    return mix_documents(
        docs, classifier, MixtureConfig(weights, source_shares, token_share, max_rate)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate passages of at least 200 bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and its counts of likely live and example secrets.

    Spans cover the full match, so an assignment's span includes the name as well as the value.
    """

    def format_span(finding: Column) -> Column:
        return F.concat_ws(":", finding["kind"], finding["match_start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return F.concat_ws(",", F.transform(findings, format_span))

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    base_kinds = [pattern.name for pattern in SECRET_PATTERNS if pattern.base]
    base_findings = F.filter(
        "secrets", lambda finding: finding["kind"].isin(base_kinds)
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", name) for name in base_kinds),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence and offset when packed into 2,048-token sequences."""
    return pack_with_default_tokenizer(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the default tokenizer from ``tokenizer_dir`` or else ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(resolved_dir, TOKENIZER)).select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding(F.col("embedding")).alias("vector")
    )
    return top_k_search(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return (
        format_conversations(turns)
        .withColumn("turns", parse_turns(formatted))
        .withColumn(
            "trained",
            F.concat_ws("", extract_loss_texts(formatted, F.col("loss_spans"))),
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", turn_texts), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
            "n_escaped_turns",
            "round_trip",
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` stable folds. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
