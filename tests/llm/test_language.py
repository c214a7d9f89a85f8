import random

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    kept_clashes,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from vanelake.llm.language import identify_language, train_language_model
from vanelake.llm.queries import language_report


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (generate_text(rng, 30, lang), lang)
        for lang in ["aa"] * 600 + ["bb", "cc"] * 40
    ]
    rows += [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return train_language_model(
        create_labelled_df(spark, rows), max_windows=120, steps=150
    )


def test_learns_rare_languages_from_capped_training_sample(spark, model):
    rng = random.Random(12)
    langs = list(SYLLABLES) * 20
    predictions_df = identify_language(
        documents(spark, [generate_text(rng, 8, lang) for lang in langs]), model
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [
        row.lang_pred for row in predictions_df.orderBy("doc_id").collect()
    ] == langs


def test_prediction_aggregates_over_entire_text(spark, model):
    rng = random.Random(13)
    text = generate_text(rng, 200_000, "aa") + generate_text(rng, 500_000, "bb")
    row = (
        identify_language(documents(spark, [text]), model)
        .select("lang_pred", "score")
        .first()
    )
    assert row.lang_pred == "bb" and 0.65 < row.score < 0.8


def test_marks_texts_without_letters_undetermined_and_preserves_other_columns(
    spark, model
):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 + 34 😀")]
    predictions = identify_language(
        add_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0.0)] * 4
    assert all(map(kept_clashes, predictions))
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("one", "en")], ("en", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_language_model(create_labelled_df(spark, rows), steps=5)
    assert identify_language(documents(spark, ["word"]), model).first()[2:] == expected


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_data, "documents")
    }
    rows = language_report(spark, sample_data).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_langs) and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.98


def test_windows_cover_every_byte_once():
    texts = [b"", b"a", bytes(range(256)), b"b" * (WINDOW_BYTES + 1)]
    reconstructed = [b""] * len(texts)
    for window, text_index, size in zip(*split_into_windows(texts)):
        reconstructed[text_index] += bytes(window[:size].tolist())
    assert reconstructed == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(14)
    windows = split_into_windows([rng.bytes(60) for _ in range(6)])[0]
    labels = np.arange(6) % 3
    network = ByteNetwork(
        *(w.astype(float) for w in train_network(windows, labels, 4, steps=2))
    )

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        pooled = perturbed._convolve(windows)[1].max(axis=0)
        return -np.log(perturbed._classify(pooled)[1][np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-3)
