"""Quality filtering with two heuristic rules and gradient-boosted trees over document-level statistics.

Monotonic constraints ensure that more symbols, all-caps words, exclamations or repetition never raise a
score. This keeps the filter reliable on text of lower quality than anything in the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from netweir.llm.batches import EncodedWords, compute_columns
from netweir.llm.boosting import GradientBooster, TreeEnsemble, sigmoid
from netweir.llm.corpus import (
    get_consistent_labels,
    sample_labelled_documents,
    read_table,
    collect_training_data,
    sanitize_text,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is (numerator, optional denominator, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_sentence_ends", "n_words", 0),
    ("n_letter_words", "n_words", 1),
    ("n_symbols", "word_chars", -1),
    ("n_capital_words", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _count_repetitions(words: EncodedWords) -> dict[str, np.ndarray]:
    """Compute exact repetition counts by factorizing each text's unigrams, then bigrams, then trigrams."""
    num_texts = words.counts.size
    vocab_size = len(words.vocabulary)
    text_indices = words.owners
    unigram_ids, unigram_keys = pd.factorize(text_indices * vocab_size + words.codes)
    bigram_ids, _ = pd.factorize(unigram_ids[:-1] * vocab_size + words.codes[1:])
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids, _ = pd.factorize(
        bigram_ids[trigram_starts] * vocab_size + words.codes[trigram_starts + 2]
    )
    repeat_starts = trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeat_mask = np.zeros(text_indices.size, bool)
    top_word_counts = np.zeros(num_texts, np.int64)
    repeat_mask[repeat_starts] = repeat_mask[repeat_starts + 1] = repeat_mask[
        repeat_starts + 2
    ] = True
    np.maximum.at(
        top_word_counts, unigram_keys // max(vocab_size, 1), np.bincount(unigram_ids)
    )
    return {
        "n_repeat_words": np.bincount(text_indices[repeat_mask], minlength=num_texts),
        "n_distinct_words": np.bincount(
            unigram_keys // max(vocab_size, 1), minlength=num_texts
        ),
        "n_top_word": top_word_counts,
    }


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `COUNT_COLUMNS` and the other counts required by `FEATURES` for each text."""
    words = EncodedWords(texts)
    vocabulary = words.vocabulary
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.binary()).to_pylist()], np.int64
    ).reshape(-1, 2)
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, f"[{SYMBOLS}]")),
        "n_short_words": words.total(word_lengths <= 3),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_sentence_ends": words.total(pc.ends_with(vocabulary, ".")),
        "n_exclamations": words.total(pc.ends_with(vocabulary, "!")),
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
        **_count_repetitions(words),
    }


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[name] / (counts[denominator].clip(min=1) if denominator else 1)
            for name, denominator, _ in FEATURES
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    forest: TreeEnsemble

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, sample_size: int = 40_000
    ) -> QualityModel:
        """Fit on at most `sample_size` documents whose `doc_id` has a `quality` label of 0 or 1.

        Null and conflicting labels are skipped. With no negative examples, the model accepts every text.
        """

        def extract_features(texts: pa.Array) -> dict[str, list]:
            return {"features": list(_build_features(compute_text_counts(texts)))}

        sample_df = sample_labelled_documents(
            docs_df, get_consistent_labels(labels_df, "quality"), sample_size
        )
        features_df = sample_df.withColumns(
            compute_columns(extract_features, "features ARRAY<DOUBLE>", col("text"))
        )
        features, targets = collect_training_data(features_df, len(FEATURES))
        return cls(
            GradientBooster(trees=60, depth=4).fit(
                features, targets, [constraint for *_, constraint in FEATURES]
            )
        )


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score `text`, adding or replacing the `COUNT_COLUMNS`, `base_failed`, `kept` and `quality_score`.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words in trigrams that occur more than once. A text fails the base
    rules if it has fewer than 50 words or more than half are in repeated trigrams; exactly half passes.
    `kept` is true if the text passes the base rules and scores at least `threshold`.

    Null or empty texts have no words and fail. There is no length limit. Rows are processed independently,
    so duplicates and null ids are preserved.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = compute_text_counts(texts)
        word_counts = counts["n_words"]
        scores = sigmoid(model.forest.margins(_build_features(counts)))
        base_failed = (word_counts < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
        )
        return {
            **counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (scores >= threshold),
            "quality_score": scores,
        }

    fields = [
        *(f"{name} BIGINT" for name in COUNT_COLUMNS),
        "base_failed BOOLEAN",
        "kept BOOLEAN",
        "quality_score DOUBLE",
    ]
    return docs_df.withColumns(
        compute_columns(score_batch, ", ".join(fields), sanitize_text())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, along with its score and underlying counts."""
    docs_df = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs_df, read_table(spark, data_dir, "labels"))
    return score_quality(docs_df, model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )
