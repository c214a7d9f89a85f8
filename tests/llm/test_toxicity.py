"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    kept_clashes,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.boosting import BoostedTrees, Isotonic
from vanelake.llm.queries import toxicity_report
from vanelake.llm.toxicity import score_toxicity, train_toxicity_model
from vanelake.llm.toxicity_features import Lexicon, extract_dense_features

TOXIC_WORDS = ["idiot", "moron", "grobnak", "grobnit", "zwurfel"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


def generate_comment(rng, toxic):
    words = generate_text(rng, rng.randrange(5, 80)).split() + rng.choices(
        TOXIC_WORDS, k=3 * toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    label_rows = [(i, int(i % 4 == 0)) for i in range(500)]
    rows = [(i, generate_comment(rng, toxic)) for i, toxic in label_rows]
    docs = add_conflicting_columns(documents(spark, rows * 2), "toxic")
    return train_toxicity_model(
        docs, labels(spark, [*label_rows, (None, 1), (1, None)]), max_rows=400
    )


def test_detects_predefined_learned_and_obfuscated_insults_in_unseen_texts(
    spark, model
):
    rng = random.Random(16)
    cases = [(generate_comment(rng, i % 2), i % 2) for i in range(100)]
    cases += [
        (f"{generate_text(rng, 20)} 1d10t, M0R0N! g.r.o.b.n.a.k", 1),
        (generate_text(rng, 100_000), 0),
    ]
    cases += [(f"{generate_text(rng, 100_000)} {' '.join(TOXIC_WORDS * 400)}", 1)]
    scored_df = score_toxicity(
        documents(spark, [text for text, _ in cases]), model
    ).orderBy("doc_id")
    assert [row[0] for row in scored_df.select("predicted").collect()] == [
        toxic for _, toxic in cases
    ]


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "score"
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(map(kept_clashes, rows))
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "known, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, known, score):
    docs = documents(spark, ["some words", None])
    model = train_toxicity_model(docs, labels(spark, known))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [score] * 2


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_data, "labels")
    }
    rows = toxicity_report(spark, sample_data).collect()
    pairs = [
        (labels_by_id[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels_by_id
    ]
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) >= 0.75
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) <= 0.03


def test_direct_address_uppercase_punctuation_and_obfuscation_each_change_one_feature():
    texts = [
        "you big idiot a b c d e f",
        "you big a b c d e f idiot",
        "YOU big idiot a b c d e f",
    ]
    texts += ["you big idiot! a b c d e f", "you big id1ot a b c d e f", ""]
    features = extract_dense_features(
        pa.array(texts), Lexicon(pa.array([], pa.string()), np.zeros(0))
    )
    assert [(row != features[0]).sum() for row in features[1:5]] == [1, 1, 1, 1]
    assert not features[5].any()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(17).normal(size=(2000, 4))
    y_true = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    trees = BoostedTrees.fit(
        features[:1500], y_true[:1500].astype(float), n_trees=30, depth=3
    )
    assert np.mean((trees.predict(features[1500:]) > 0) == y_true[1500:]) > 0.95


def test_isotonic_calibration_pools_adjacent_violators():
    scores = np.array([1.0, 2, 3, 3, 4, 5])
    calibrator = Isotonic.fit(scores, np.array([0.0, 1, 0, 0, 1, 1]))
    assert calibrator.predict(scores) == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 1, 1])
