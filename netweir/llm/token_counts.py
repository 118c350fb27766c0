"""Token counts under a unigram model, using a Viterbi search that does not materialise the tokens.

An Aho-Corasick automaton finds the pieces that end at each position. Each position stores only its best
score and the token count of that path, so no lattice or backtracking is needed. The rules match the
unigram tokenizers in the sentencepiece and tokenizers libraries:

- Ties between paths are broken in favour of the longer last piece.
- A character that is not in the vocabulary is unknown, and gets the minimum piece score minus 10.
- An unknown character is one token per byte if the model has byte fallback. Otherwise consecutive
  unknown characters count as one token.

Scores are accumulated in double precision to match tokenizers.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from netweir.llm.batches import WordCache, compute_columns, per_worker, split_by, totals
from netweir.llm.corpus import read_table, tokenizer_file, sanitize_text

_UNKNOWN_PENALTY = 10.0
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


class UnigramCounter:
    """Token counter that uses the pieces, scores and normaliser of a serialised sentencepiece model."""

    def __init__(self, model_file: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_file)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self._has_bytes = any(map(model.is_byte, ids))
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        # If no token can span a word boundary, every path splits there, so words can be counted independently.
        self._by_word = _SPACE in self._scores and all(
            map(_WORD.fullmatch, self._scores)
        )
        self._counted = WordCache(
            lambda words: pa.array([self.viterbi(word) for word in words], pa.int64())
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        words, offsets = split_by(texts, self._split)
        return totals(self._counted(words), offsets)

    def _split(self, text: str) -> list[str]:
        normalised = self._model.normalize(text)
        return _WORD.findall(normalised) if self._by_word else [normalised]

    def viterbi(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of a normalised text."""
        scores, counts = [0.0], [0]
        matches = self._automaton.iter(text)
        sentinel = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, sentinel)
        unknown_run_end = -1
        for pos, character in enumerate(text):
            best_score, count, min_length = -math.inf, 0, 0
            # The automaton yields pieces with the same end position from longest to shortest.
            while match_end == pos:
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
                min_length = length
                match_end, (length, score) = next(matches, sentinel)
            if (
                min_length != 1
                and (path_score := scores[-1] + self._unknown_score) > best_score
            ):
                num_tokens = (
                    len(character.encode())
                    if self._has_bytes
                    else int(unknown_run_end != pos)
                )
                best_score = path_score
                count = counts[-1] + num_tokens
                unknown_run_end = pos + 1
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace `n_tokens`, the length of the best unigram segmentation of `text`.

    The pieces of a non-unigram model are also treated as a unigram vocabulary, so the result only
    approximates that model's token count. Null or empty text has 0 tokens, and there is no length limit.
    Rows are processed independently, so duplicate rows and null ids are preserved.
    """
    model_file = Path(model_path).read_bytes()

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": per_worker(UnigramCounter, model_file).count(texts)}

    return docs.withColumns(
        compute_columns(count_batch, "n_tokens BIGINT", sanitize_text())
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of each document, for budgeting a training mix before encoding."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_tokens"
    )
