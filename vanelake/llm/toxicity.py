"""Toxicity scores from boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.llm.batches import find_runs, split_batches, split_words, slice_texts
from vanelake.llm.boosting import BoostedTrees, Isotonic
from vanelake.llm.columns import text_or_empty
from vanelake.llm.labelled import sample_labelled_documents
from vanelake.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    extract_terms,
)
from vanelake.shipping import ship_package

_NUM_FOLDS = 5

# A term's weight is the Wilson lower bound, at this z-score, on the fraction of its mentions in toxic
# texts. Abuse tends to be repeated, so mentions are capped per text to stop one text dominating.
_WILSON_Z = 2.0
_MENTIONS_PER_TEXT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees trained on its features, and an isotonic calibrator."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = np.zeros(len(texts))
        for text_slice in slice_texts(texts):
            margins[text_slice] = self.trees.predict(
                extract_dense_features(texts[text_slice], self.lexicon)
            )
        return self.calibration.predict(margins)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_rows`` documents with a ``toxic`` value in ``labels``.

    The lexicon holds the ``max_terms`` words and stems most associated with toxic texts. Training
    uses cross-fitting: each text's features come from an out-of-fold lexicon and its calibration
    score from out-of-fold trees, so both are distributed as they will be on unseen texts. The final
    model averages the trees from all folds.

    Null labels are ignored. With no labels every score is 0, and with a single class every score
    equals that label.
    """
    ship_package(docs.sparkSession)
    sample = sample_labelled_documents(docs, labels, "toxic", max_rows).select(
        F.make_valid_utf8("text").alias("text"),
        (F.col("toxic") > 0).alias("toxic"),
        F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold"),
    )
    *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, max_terms)
    table = _cross_fitted_features(sample, out_of_fold_lexicons)
    if not table.num_rows:
        return ToxicityModel(
            lexicon, BoostedTrees(0.0, []), Isotonic.fit(np.zeros(0), np.zeros(0))
        )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(table.num_rows, -1)
    targets = table["toxic"].to_numpy().astype(float)
    folds = table["fold"].to_numpy()
    # Sort so that floating-point sums, and hence the trees, do not depend on Spark's partitioning.
    order = np.lexsort((folds, targets, *features.T))
    features = features[order]
    targets = targets[order]
    folds = folds[order]

    margins, fold_models = np.zeros(len(features)), []
    for fold in range(_NUM_FOLDS):
        is_held_out = folds == fold
        fold_models.append(
            BoostedTrees.fit(
                features[~is_held_out], targets[~is_held_out], n_trees, depth
            )
        )
        margins[is_held_out] = fold_models[-1].predict(features[is_held_out])
    return ToxicityModel(
        lexicon, BoostedTrees.mean(fold_models), Isotonic.fit(margins, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` for each full ``text``, and ``predicted``: 1 if the score is >= 0.5, else 0.

    Null texts are scored as empty strings. Scores depend only on ``text``, so identical texts get
    identical scores. No shuffle is required.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts))

    # Mark the UDF nondeterministic so that a filter on its result does not run the model again.
    scored_docs = docs.withColumn(
        "score", predict.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one fitted on the full sample."""
    base_rate = sample.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0

    def compute_term_weight(held_out_fold: int) -> Column:
        is_training_fold = F.col("fold") != held_out_fold
        toxic_texts, toxic_mentions, mentions = (
            F.sum(F.when(is_training_fold, F.col(name)))
            for name in ("toxic_texts", "toxic_mentions", "mentions")
        )
        lower_bound = _wilson_lower_bound(toxic_mentions, mentions)
        return F.when(
            (toxic_texts > 1) & (lower_bound > base_rate), lower_bound
        ).otherwise(0.0)

    weights = F.array(*map(compute_term_weight, range(_NUM_FOLDS + 1)))
    counts_schema = "term STRING, fold INT, toxic_texts BIGINT, toxic_mentions BIGINT, mentions BIGINT"
    table = (
        sample.mapInArrow(_count_terms, counts_schema)
        .groupBy("term")
        .agg(weights.alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights_by_lexicon = (
        pc.list_flatten(table["weights"]).to_numpy().reshape(-1, _NUM_FOLDS + 1).T
    )
    return [
        Lexicon(table["term"].combine_chunks(), term_weights.copy())
        for term_weights in weights_by_lexicon
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _WILSON_Z * F.sqrt(
        successes * (trials - successes) / trials + _WILSON_Z**2 / 4
    )
    return (successes + _WILSON_Z**2 / 2 - margin) / (trials + _WILSON_Z**2)


def _iter_fold_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in range(_NUM_FOLDS):
            for fold_batch in split_batches(
                [batch.filter(pc.equal(batch["fold"], fold))]
            ):
                yield fold, fold_batch


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's mentions in all texts and in toxic texts, for each batch of each fold."""
    for fold, batch in _iter_fold_batches(batches):
        words = split_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for terms in extract_terms(words.vocabulary):
            encoded = terms.dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)[words.codes]
            term_text_keys = np.sort(codes * len(batch) + words.owners)
            key_starts, mentions = find_runs(term_text_keys)
            mentions = np.minimum(mentions, _MENTIONS_PER_TEXT)
            codes, text_indices = np.divmod(term_text_keys[key_starts], len(batch))
            term_starts, _ = find_runs(codes)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary.take(codes[term_starts]),
                    "fold": np.full(len(term_starts), fold, np.int32),
                    "toxic_texts": np.add.reduceat(
                        is_toxic[text_indices].astype(np.int64), term_starts
                    ),
                    "toxic_mentions": np.add.reduceat(
                        mentions * is_toxic[text_indices], term_starts
                    ),
                    "mentions": np.add.reduceat(mentions, term_starts),
                }
            )


def _cross_fitted_features(sample: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, batch in _iter_fold_batches(batches):
            features = pa.array(
                list(extract_dense_features(batch["text"], lexicons[fold]))
            )
            yield batch.select(["toxic", "fold"]).append_column("features", features)

    return sample.mapInArrow(
        extract_batch_features, "toxic BOOLEAN, fold INT, features ARRAY<DOUBLE>"
    ).toArrow()
