import random

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    is_native_plan,
    kept_clashes,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.domains import MAX_DOMAINS, train_domain_classifier
from vanelake.llm.mixing import (
    MixtureConfig,
    find_dominant_sources,
    fit_rates,
    mix_documents,
    resample,
)
from vanelake.llm.queries import LOW_QUALITY, mixing_rates

WEIGHTS = {"aa": 2, "bb": 1, "cc": 1}


def create_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")


def train_classifier(spark, rows):
    return train_domain_classifier(
        spark.createDataFrame(rows, "text STRING, domain STRING")
    )


def expected_tokens(rows, membership):
    return sum(row.rate * row.n_tokens * membership(row) for row in rows)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(18)
    rows = [
        (generate_text(rng, 300, lang), lang) for lang in WEIGHTS for _ in range(40)
    ]
    return train_classifier(spark, [*rows, ("unlabelled", None)])


def test_expected_tokens_match_domain_and_source_targets(spark, classifier):
    rng = random.Random(19)
    langs = ["aa"] * 7 + ["bb"] * 2 + ["cc"]
    texts = [
        " ".join(generate_text(rng, 20, lang) for lang in rng.choices(langs, k=2))
        for _ in range(900)
    ]
    sources = ["hot", "hot", "a", None]
    docs = create_documents_df(
        spark, [(i, rng.choice(sources), text) for i, text in enumerate(texts)]
    )
    assert find_dominant_sources(docs, 0.4) == ["hot"]
    mixture_df = mix_documents(
        docs, classifier, MixtureConfig(WEIGHTS, {"hot": 0.25}, token_share=0.8)
    )
    rows = mixture_df.collect()
    token_budget = 0.8 * 900 * 40
    assert is_native_plan(mixture_df) and all(0 <= row.rate <= 4 for row in rows)
    assert sum(0.1 < row.posteriors["aa"] < 0.9 for row in rows) > 100
    for domain, weight in WEIGHTS.items():
        domain_tokens = expected_tokens(rows, lambda row: row.posteriors[domain])
        assert domain_tokens == pytest.approx(token_budget * weight / 4, rel=0.01)
    hot_source_tokens = expected_tokens(rows, lambda row: row.source == "hot")
    assert hot_source_tokens == pytest.approx(token_budget / 4, rel=0.01)
    assert all(abs(row.n_copies - row.rate) < 1 for row in rows)
    assert resample(mixture_df).count() * 40 == pytest.approx(token_budget, rel=0.06)


def test_handles_duplicates_nulls_and_missing_domain(spark, classifier):
    rng = random.Random(20)
    duplicate = (1, "s", generate_text(rng, 50_000, "aa"))
    rows = [
        duplicate,
        duplicate,
        (1, "t", duplicate[2]),
        (None, None, generate_text(rng, 150_000, "bb")),
        (2, "s", None),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows), "rate", "domain")
    actual = mix_documents(docs, classifier, MixtureConfig(WEIGHTS)).collect()
    assert all(map(kept_clashes, actual)) and len(actual) == 5
    rows_with_text = [row for row in actual if row.text]
    assert to_multiset(
        (row.domain, row.n_tokens, round(row.rate, 2)) for row in rows_with_text
    ) == {
        ("aa", 50_000, 1.33): 3,
        ("bb", 150_000, 0.67): 1,
    }
    (null_text_row,) = (row for row in actual if not row.text)
    assert null_text_row.n_tokens == 0 and null_text_row.posteriors == pytest.approx(
        classifier.priors
    )


def test_empty_labels_give_uniform_rates_and_empty_input_returns_no_rows(spark):
    untrained_classifier = train_classifier(spark, [])
    config = MixtureConfig({}, token_share=0.5)
    row = mix_documents(
        create_documents_df(spark, [(1, "s", "two words")]),
        untrained_classifier,
        config,
    ).first()
    assert (row.domain, row.rate) == ("other", 0.5)
    assert (
        mix_documents(
            create_documents_df(spark, []), untrained_classifier, config
        ).collect()
        == []
    )


def test_domains_beyond_limit_are_merged_into_other(spark):
    model = train_classifier(
        spark, [(f"word{i}", f"domain{i}") for i in range(2 * MAX_DOMAINS)]
    )
    assert len(model.domains) == MAX_DOMAINS + 1 and model.priors["other"] == 0.5


def test_infeasible_targets_converge_to_constrained_optimum(spark):
    memberships = np.array([[1, 0], [0.8, 0.2], [0.3, 0.7], [0, 1]])
    weights = np.array([50, 30, 15, 5])
    targets = np.array([20.0, 80.0])
    membership_df = spark.createDataFrame(
        zip(weights.tolist(), memberships.tolist()),
        "weight BIGINT, membership ARRAY<DOUBLE>",
    )
    fitted_df = fit_rates(membership_df, targets.tolist(), start=1.0, max_rate=2.0)
    rates = np.array(
        [row.rate for row in fitted_df.orderBy("weight", ascending=False).collect()]
    )

    def compute_loss(rates):
        return (
            ((rates * weights) @ memberships - targets) ** 2 / (weights @ memberships)
        ).sum(axis=-1)

    grid = np.stack(np.meshgrid(*[np.linspace(0, 2, 21)] * 4), axis=-1)
    assert compute_loss(rates) <= 1.001 * compute_loss(grid).min()


def test_rejects_invalid_config():
    for settings in ({"max_rate": -1}, {"source_shares": {"a": 0.7, "b": 0.7}}):
        with pytest.raises(ValueError):
            MixtureConfig(WEIGHTS, **settings)


def test_predicted_domain_matches_language_for_unlabelled_sample_documents(
    spark, sample_data
):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_data, "documents")
    }
    labelled_ids = {row["doc_id"] for row in read_sample_rows(sample_data, "labels")}
    rows = mixing_rates(spark, sample_data).collect()
    unlabelled = [
        row
        for row in rows
        if row.doc_id not in labelled_ids and row.domain != LOW_QUALITY
    ]
    assert (
        len(unlabelled) > 400
        and np.mean([row.domain == true_langs[row.doc_id] for row in unlabelled]) > 0.97
    )
    total_tokens = sum(row.n_tokens for row in rows)
    assert expected_tokens(rows, lambda row: 1) == pytest.approx(total_tokens, rel=0.01)
