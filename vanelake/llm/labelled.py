"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.llm.columns import store, text_or_empty


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, *extra_cols: str
) -> DataFrame:
    """Materialize ``text``, ``label_col`` and ``extra_cols`` for at most ``max_rows`` documents.

    ``labels`` contains ``doc_id`` and the integer ``label_col``. Rows where either is null are
    dropped, and the highest label is used if a document has several. Documents are sampled by a
    hash of their id and deduplicated by id. Only the sampled ids are broadcast.
    """
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col(label_col).cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    content = F.struct(text_or_empty().alias("text"), *extra_cols).alias("content")
    return store(
        docs.select(F.col("doc_id").cast("long"), content)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", label_col)
        .agg(F.max("content").alias("content"))
        .select("content.*", label_col)
    )
