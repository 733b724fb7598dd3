"""Language identification with a byte-level bidirectional recurrent network.

Texts are split into fixed-length windows, so thousands can be processed as a batch and the cost per
byte is independent of text length. The network classifies each byte using context from both
directions within its window, and a document's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fieldtrail.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from fieldtrail.llm.byte_gru import PAD_TOKEN, ByteGru, train
from fieldtrail.llm.frames import Results, add_text_columns
from fieldtrail.llm.sampling import LabelledSample
from fieldtrail.llm.texts import TextBatch
from fieldtrail.operators.relational import add_columns

UNDETERMINED = "und"
WINDOW_BYTES = 48

_WINDOW_BATCH_SIZE = 512
_LETTER_PATTERN = r"\p{L}"
_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, ordered by class index."""

    languages: list[str]
    network: ByteGru


def fit_language_model(
    sample: LabelledSample,
    hidden_size: int = 8,
    steps: int = 300,
    windows_per_text: int = 8,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a sample labelled by language. Training is deterministic.

    Collects at most ``windows_per_text`` evenly spaced windows from each sampled text. If no text
    contains a letter, the model's only label is `UNDETERMINED`. ``hidden_size`` is the state size
    per direction; a few units are enough for a few languages, while dozens need 32 or more.
    """
    examples_df = add_columns(
        sample.examples.filter(sample.examples["text"].rlike(_LETTER_PATTERN)),
        bytes="binary(text)",
        stride=f"int(greatest(ceil(length(bytes) / {windows_per_text}), {WINDOW_BYTES}))",
    )
    windows_expr = f"""transform(sequence(1, length(bytes), stride),
                           start -> substring(bytes, start, {WINDOW_BYTES}))"""
    table = examples_df.selectExpr(
        "string(label) AS label", f"explode({windows_expr}) AS piece"
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("piece", "ascending")])
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(max(len(languages), 1), hidden_size, rng)
    if len(languages) > 1:
        windows, _ = _split_byte_windows(
            TextBatch.of(table["piece"].combine_chunks().view(pa.string()))
        )
        train(network, windows, labels, steps, rng)
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its mean-pooled probability ``score``.

    Texts that are null or contain no letters are `UNDETERMINED` with score 0. Ties are broken
    alphabetically. Predictions use the full text and no other column, and require no shuffle.
    """
    labels = [*model.languages, UNDETERMINED]

    def predict(texts: TextBatch) -> Results:
        windows, doc_indices = _split_byte_windows(texts)
        prob_sums = np.zeros((len(texts), len(model.languages)))
        for start in range(0, len(doc_indices), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            np.add.at(
                prob_sums,
                doc_indices[batch],
                model.network.probabilities(windows[:, batch]).sum(0).T,
            )
        has_letter = np.asarray(
            pc.match_substring_regex(texts.strings, _LETTER_PATTERN)
        )
        label_indices = np.where(
            has_letter, prob_sums.argmax(axis=1), len(model.languages)
        )
        score = prob_sums.max(axis=1) / np.maximum(prob_sums.sum(axis=1), 0.5)
        return {
            "lang_pred": pa.array(labels).take(label_indices),
            "score": score * has_letter,
        }

    return add_text_columns(docs, predict, "lang_pred string, score double")


def _split_byte_windows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping, ASCII-lowercased byte windows and the document index of each."""
    offsets = lengths_to_offsets(-(-np.diff(texts.offsets) // WINDOW_BYTES))
    doc_indices = offsets_to_parent_indices(offsets)
    starts = (
        texts.offsets[doc_indices]
        + (np.arange(len(doc_indices)) - offsets[doc_indices]) * WINDOW_BYTES
    )
    padded = np.pad(texts.classify(_LOWERCASE_TABLE), (0, WINDOW_BYTES))
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts].T.astype(
        np.int16, order="C"
    )
    windows[
        np.arange(WINDOW_BYTES)[:, None] >= texts.offsets[doc_indices + 1] - starts
    ] = PAD_TOKEN
    return windows, doc_indices
