import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.packing import OpenBins, assemble_sequences, pack_documents
from vanelake.llm.queries import TOKENIZER, packing_plan
from vanelake.llm.tokenizing import TextEncoder

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZsÉİΣ\u0301'.,!7 \n\xa0", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


def get_tokenizer_path(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def expected_chunks(rows, sequence_length, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), sequence_length)):
            chunk = token_ids[start : start + sequence_length]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def sequence_sizes(chunks):
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    return list(sizes.values())


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_packing_preserves_tokens_of_edge_case_and_long_texts(spark, name):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "ΣΑΣ e ́ İ\x1cit's\x85x 'll",
        "z" * 500,
    ]
    texts += [generate_text(rng, rng.randrange(40)) for _ in range(100)] + [
        generate_text(rng, 20_000)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = add_conflicting_columns(documents(spark, rows), "ids", "offset")
    packed_df = pack_documents(
        docs, get_tokenizer_path(name), sequence_length=64, open_bins=4
    )
    chunks = packed_df.collect()
    assert to_multiset((*c[:4], bytes(c.ids)) for c in chunks) == to_multiset(
        expected_chunks(rows, 64, name)
    )
    assert max(sequence_sizes(chunks)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[c.sequence_id][4 * c.offset :].startswith(c.ids) for c in chunks
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_data, "documents")
    ]
    chunks = packing_plan(spark, sample_data).collect()
    expected = (
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks(rows, 2048)
    )
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    sizes = sequence_sizes(chunks)
    assert max(sizes) <= 2048 and len(sizes) <= 1.005 * math.ceil(sum(sizes) / 2048)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.characters(codec="utf-8") | EDGE_CASE_FRAGMENTS).map("".join))
)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, tokenizer, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(token_ids, "<u4").tolist() for token_ids in actual
    ] == expected


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).collect() == []


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_placement_matches_list_based_best_fit(lengths, max_open):
    bins, loads = OpenBins(20, max_open), []
    for length in lengths:
        best_fit_load = max((load for load in loads if load + length <= 20), default=0)
        assert bins.place(length)[1] == best_fit_load
        if best_fit_load:
            loads.remove(best_fit_load)
        if best_fit_load + length < 20:
            loads = [*sorted(loads)[: max_open - 1], best_fit_load + length]
