import random

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from tests.llm.corpora import generate_text, add_conflicting_columns
from vanelake.llm.columns import store

# Fake credential for testing.
SECRET = "9f3b0c6a43eb78aa99cbd7049c57"


def write_corpus(spark, data_dir, rows):
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], schema)
    add_conflicting_columns(docs, "score", "secrets", "rate").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(22)
    langs = ["aa"] * 240 + ["bb"] * 60
    rows = [
        (i, generate_text(rng, 100, lang), lang, f"s{i % 9}")
        for i, lang in enumerate(langs)
    ]
    rows += [(300, None, "aa", "s0"), (301, "12 34", None, None), rows[0]]
    rows += [
        (302, rows[1][1] + " extra", "aa", "s1"),
        (None, generate_text(rng, 50), None, None),
    ]
    rows += [(303, f'{generate_text(rng, 80)} token = "{SECRET}"', "aa", "s2")]
    data_dir = write_corpus(spark, tmp_path, rows)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, masked, sampled, chunks = stage_outputs

    assert all(
        list(stage[0].asDict()) == DOCUMENT_COLUMNS for stage in stage_outputs[:-1]
    )
    assert len(filtered) == len(rows) - 2 and not {300, 301} & {
        row.doc_id for row in filtered
    }
    assert len(deduplicated) == 302 and {row.doc_id for row in deduplicated} == {
        *range(300),
        303,
        None,
    }
    (changed_row,) = set(masked) - set(deduplicated)
    assert changed_row.text.endswith(
        'token = "<SECRET>"'
    ) and changed_row.n_chars == len(changed_row.text)
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(masked)
    assert len(sampled) == pytest.approx(151, abs=20)
    assert sum(row.lang == "bb" for row in sampled) / len(sampled) == pytest.approx(
        1 / 3, abs=0.06
    )
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in sampled}


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
