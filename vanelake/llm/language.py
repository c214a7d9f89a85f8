"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.llm.batches import slice_texts
from vanelake.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from vanelake.llm.columns import store, text_or_empty, with_fields
from vanelake.shipping import ship_package

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier network, which is None if there are no labels."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each binary text's most likely language and its mean probability over the text."""
        # Column 0 (undetermined) stays zero, so argmax selects it only for texts with no windows.
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for batch in slice_texts(texts) if self.network else ():
            windows, text_ids, sizes = split_into_windows(texts[batch].to_pylist())
            np.add.at(
                totals[batch, 1:],
                text_ids,
                self.network.predict(windows) * sizes[:, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=1)
        )
        scores = totals.max(axis=1) / np.maximum(
            totals.sum(axis=1), np.finfo(float).tiny
        )
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    labelled: DataFrame,
    max_windows: int = 12_000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a language classifier on a sample of the ``text`` and ``lang`` columns.

    The sample holds at most ``max_windows`` 128-byte windows, each from a pseudorandom offset in
    one text. Sampling probability is inversely proportional to language frequency, which roughly
    balances the classes. Sampling is hash-based and so independent of row order. Rows with a null
    language or no letters are dropped, and duplicates count once. If no rows remain, an empty model
    is returned.
    """
    text = text_or_empty()
    docs = labelled.select(F.col("lang").cast("string"), "text").dropna(subset="lang")
    # The sample cannot hold more than max_windows languages, and the limit bounds the broadcast.
    counts = store(
        docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_windows)
    )
    text_hash = F.pmod(F.xxhash64(text), F.lit(2**52))
    start = text_hash % (F.greatest(F.octet_length(text) - WINDOW_BYTES, F.lit(0)) + 1)
    valid_docs = docs.filter(text.rlike(_LETTER_PATTERN))
    windows = valid_docs.join(F.broadcast(counts), "lang").select(
        "lang",
        (text_hash / 2**52 * F.col("count")).alias("turn"),
        F.substring(text.cast("binary"), start.cast("int") + 1, WINDOW_BYTES).alias(
            "window"
        ),
    )
    candidates = windows.filter(F.col("turn") < max_windows).distinct()
    sample = candidates.orderBy("turn", "lang").limit(max_windows).collect()
    if not sample:
        return LanguageModel()
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    inputs, _, _ = split_into_windows([row.window for row in sample])
    return LanguageModel(
        tuple(languages), train_network(inputs, labels, filters_per_width, steps)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1, based only on ``text``.

    Predictions are averaged over all windows regardless of text length, so a bilingual text scores
    about 0.5. A text that is null or has no letters gets ``und`` with score 0, as does every text
    if the model is empty. Ties are broken alphabetically by language. No shuffle is required.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    text = text_or_empty()
    model_input = F.when(text.rlike(_LETTER_PATTERN), text).otherwise("").cast("binary")
    # Mark the UDF nondeterministic so that filtering on its result does not run inference twice.
    return with_fields(docs, predict.asNondeterministic()(model_input))
