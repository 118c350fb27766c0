"""Toxicity scores from boosted trees over a few dense features, calibrated by isotonic regression.

Abuse differs by language and community, so most of the lexicon is learned: Spark counts every word and
word stem in the labelled documents, and keeps those that mostly occur in toxic ones. To prevent target
leakage, a document's features must not depend on its own contribution to the lexicon. The labelled
documents are therefore split into folds, and each fold's features use an out-of-fold lexicon.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_prepend,
    col,
    count_if,
    crc32,
    lit,
    pmod,
    posexplode,
    when,
)

from netweir.llm.batches import (
    EncodedWords,
    compute_columns,
    map_batches,
    slice_by_bytes,
)
from netweir.llm.boosting import GradientBooster, TreeEnsemble, IsotonicCalibrator
from netweir.llm.corpus import (
    get_consistent_labels,
    sample_labelled_documents,
    read_table,
    collect_training_data,
    sanitize_text,
)
from netweir.plans.stored import ScratchScope

THRESHOLD = 0.3

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch dumb fuck idiot imbecile jerk loser moron scum stupid
    arschloch depp dummkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo""".split()
SECOND_PERSON = """
    you your yours yourself you're u
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú usted ustedes tus eres""".split()

_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$!*_.]+\pL|^[013457]\pL{3}|\pL{3}[013457]$|"
    + "|".join(3 * a for a in string.ascii_lowercase)
)
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_NUM_FOLDS = 4
# A term's presence in a document is its frequency per passage of this many words, capped at 1. Document
# length is padded by one passage to down-weight a single occurrence in a short document.
_PASSAGE_WORDS = 50
# A term's lift is its toxic rate, rescaled so that the base rate maps to 0 and always toxic maps to 1.
# The rate is smoothed with this many pseudo-documents at the base rate.
_SMOOTHING = 1
_LIFT_THRESHOLDS = (0.4, 0.6, 0.8, 0.93)

# Feature names and their monotonic constraints.
FEATURES = {
    **{f"density_from_lift_{lift}": 1 for lift in _LIFT_THRESHOLDS},
    "weighted_density": 1,
    "distinct_hit_density": 1,
    "highest_lift": 1,
    "insult_density": 1,
    "second_person_proximity": 1,
    "capital_rate": 0,
    "punctuation_rate": 0,
    "exclamation_rate": 0,
    "obfuscation_rate": 0,
    "words": 0,
}


def _normalise_words(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase words, trim punctuation and undo obfuscation such as `1d!ooot`. Also return an obfuscation mask."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(
            r"(.)\1{2,}", r"\1", re.sub(r"[\W_]", "", word.translate(_LEETSPEAK_MAP))
        )
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_obfuscated, pa.array(deobfuscated, words.type)),
        is_obfuscated,
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words with a trailing space, followed by their stems for each stem length."""
    terminated = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    stems = [pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS]
    return pa.concat_arrays(
        [
            terminated,
            *[pc.if_else(pc.ends_with(stem, " "), None, stem) for stem in stems],
        ]
    )


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems with their lifts."""

    terms: pa.Array
    lifts: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of `FEATURES` per text."""
        words = EncodedWords(texts)
        normalised, is_obfuscated = _normalise_words(words.vocabulary)
        term_indices = (
            pc.index_in(_extract_terms(normalised), self.terms).fill_null(-1).to_numpy()
        )
        lifts = (
            np.append(self.lifts, 0)[term_indices]
            .reshape(len(_STEM_LENGTHS) + 1, len(normalised))
            .max(axis=0)
        )
        is_insult = np.asarray(pc.is_in(normalised, pa.array(INSULTS)))
        is_second_person = np.asarray(pc.is_in(normalised, pa.array(SECOND_PERSON)))

        hits = np.flatnonzero(((lifts >= _LIFT_THRESHOLDS[0]) | is_insult)[words.codes])
        doc_indices = words.owners[hits]
        hit_lifts = lifts[words.codes[hits]].clip(min=0)
        _, first_hits = np.unique(
            doc_indices * len(normalised) + words.codes[hits], return_index=True
        )
        max_lifts = np.zeros(len(texts))
        proximity = np.zeros(hits.size)
        np.maximum.at(max_lifts, doc_indices, hit_lifts)
        for offset in (-4, 4, -3, 3, -2, 2, -1, 1):
            neighbours = (hits + offset).clip(0, words.codes.size - 1)
            proximity[
                is_second_person[words.codes[neighbours]]
                & (words.owners[neighbours] == doc_indices)
            ] = 1 / abs(offset)

        counts = [
            *[
                np.bincount(doc_indices, hit_lifts >= threshold, len(texts))
                for threshold in _LIFT_THRESHOLDS
            ],
            np.bincount(doc_indices, hit_lifts**3, len(texts)),
            np.bincount(
                doc_indices[first_hits], hit_lifts[first_hits] ** 3, len(texts)
            ),
            max_lifts * words.counts,
            words.total(is_insult),
            np.bincount(doc_indices, proximity, len(texts)),
            words.total(pc.utf8_is_upper(words.vocabulary)),
            words.total(
                pc.not_equal(
                    words.vocabulary, pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION)
                )
            ),
            words.total(pc.ends_with(words.vocabulary, "!")),
            words.total(is_obfuscated),
        ]
        return np.column_stack(
            [*(count / words.counts.clip(min=1) for count in counts), words.counts]
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch slice, yield each term's total presence per cell, where a cell is a (fold, label) pair."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = EncodedWords(rows["text"])
        vocab_size = len(words.vocabulary)
        terms = _extract_terms(
            _normalise_words(words.vocabulary)[0]
        ).dictionary_encode()
        num_terms = len(terms.dictionary)
        cells = rows["cell"].to_numpy().astype(np.int64)
        presence = np.zeros(2 * _NUM_FOLDS * num_terms)
        for codes in (
            terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(_STEM_LENGTHS) + 1, vocab_size)
        ):
            term_codes = codes[words.codes]
            pairs, term_freqs = np.unique(
                (words.owners * num_terms + term_codes)[term_codes >= 0],
                return_counts=True,
            )
            doc_indices, term_indices = np.divmod(pairs, max(num_terms, 1))
            percent = np.rint(
                100
                * np.minimum(
                    1,
                    term_freqs
                    * _PASSAGE_WORDS
                    / (words.counts[doc_indices] + _PASSAGE_WORDS),
                )
            )
            np.add.at(presence, cells[doc_indices] * num_terms + term_indices, percent)
        by_cell = presence.astype(np.int64).reshape(2 * _NUM_FOLDS, num_terms)
        yield pa.record_batch(
            {
                "term": terms.dictionary,
                **{f"cell{cell}": sums for cell, sums in enumerate(by_cell)},
            }
        )


def _prune_uninformative_terms(terms: DataFrame) -> DataFrame:
    """Per lexicon, null out low `lifts` and those of stems that don't beat a longer term (`wor` vs `worthless`)."""
    term = col("term")
    lexicon_indices = range(_NUM_FOLDS + 1)
    stems = array_compact(
        array(
            *[when(F.length(term) > end, term.substr(1, end)) for end in _STEM_LENGTHS]
        )
    )
    exploded = terms.select(
        posexplode(array_prepend(stems, term)).alias("cut", "term"), "lifts"
    )

    def get_informative_lift(index: int) -> Column:
        lift, longer_lift = (
            F.max(when(cond, col("lifts")[index]))
            for cond in (col("cut") == 0, col("cut") > 0)
        )
        return when(
            (lift >= _LIFT_THRESHOLDS[0])
            & (longer_lift.isNull() | (lift > longer_lift)),
            lift,
        )

    pruned = exploded.groupBy("term").agg(
        array(*map(get_informative_lift, lexicon_indices)).alias("lifts")
    )
    return pruned.filter(array_max("lifts").isNotNull())


def _learn_lexicons(labelled: DataFrame, base_rate: float) -> list[Lexicon]:
    """Learn one out-of-fold lexicon per fold, followed by a lexicon over all folds."""
    cell_cols = [f"cell{cell}" for cell in range(2 * _NUM_FOLDS)]
    cells = labelled.select("text", (2 * _fold() + col("label")).alias("cell"))
    term_counts = map_batches(
        cells,
        _count_terms,
        ", ".join(["term STRING", *(f"{name} BIGINT" for name in cell_cols)]),
    )

    def compute_lift(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        clean, toxic = (
            sum(F.sum(cell_cols[2 * fold + label]) for fold in folds) / 100
            for label in (0, 1)
        )
        return (toxic - base_rate * (toxic + clean)) / (
            (toxic + clean + _SMOOTHING) * (1 - base_rate)
        )

    lifts = term_counts.groupBy("term").agg(
        array(*map(compute_lift, range(_NUM_FOLDS + 1))).alias("lifts")
    )
    pruned = (
        _prune_uninformative_terms(
            lifts.filter(array_max("lifts") >= _LIFT_THRESHOLDS[0])
        )
        .toArrow()
        .sort_by("term")
    )
    terms = pruned["term"].combine_chunks()
    lift_columns = (
        pc.list_flatten(pruned["lifts"])
        .fill_null(0)
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
        .T
    )
    return [
        Lexicon(terms.filter(column > 0), column[column > 0]) for column in lift_columns
    ]


def _fold() -> Column:
    return pmod(F.hash(col("doc_id").cast("long")), lit(_NUM_FOLDS))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 40_000
    ) -> ToxicityModel:
        """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

        The lexicon is learned from all labelled documents. The trees are fitted on at most `sample_size`
        of them. Null and conflicting labels are skipped. With no toxic examples, every score is 0.
        """
        with ScratchScope() as scratch:
            label_lookup = scratch.lookup(get_consistent_labels(labels, "toxic"))
            base_rate = label_lookup.rows.agg(
                (count_if(col("label") == 1) + 1) / (F.count("*") + 2)
            ).first()[0]
            labelled = label_lookup.join(
                docs.select("doc_id", sanitize_text().alias("text")), "doc_id"
            )
            *fold_lexicons, lexicon = _learn_lexicons(labelled, base_rate)

            def compute_oof_features(
                texts: pa.Array, folds: pa.Array
            ) -> dict[str, list]:
                features = np.zeros((len(texts), len(FEATURES)))
                for fold, oof_lexicon in enumerate(fold_lexicons):
                    in_fold = folds.to_numpy() == fold
                    features[in_fold] = oof_lexicon.features(texts.filter(in_fold))
                return {"features": list(np.column_stack([features, folds]))}

            columns = compute_columns(
                compute_oof_features, "features ARRAY<DOUBLE>", col("text"), _fold()
            )
            sample = sample_labelled_documents(
                docs, label_lookup.rows, sample_size
            ).withColumns(columns)
            matrix, targets = collect_training_data(sample, len(FEATURES) + 1)

        features, folds = matrix[:, :-1], matrix[:, -1]
        ensembles = []
        oof_margins = np.zeros(targets.size)
        for in_fold in (folds == fold for fold in range(_NUM_FOLDS)):
            ensembles.append(
                GradientBooster().fit(
                    features[~in_fold], targets[~in_fold], list(FEATURES.values())
                )
            )
            oof_margins[in_fold] = ensembles[-1].margins(features[in_fold])
        return cls(
            lexicon,
            TreeEnsemble.mean(ensembles),
            IsotonicCalibrator.fit(oof_margins, targets),
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text in `text_col` is toxic. Text with no words scores 0."""

        def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
            features = self.lexicon.features(texts)
            return {
                "score": self.calibration(self.forest.margins(features))
                * (features[:, -1] > 0)
            }

        return compute_columns(score_texts, "score DOUBLE", sanitize_text(text_col))[
            "score"
        ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` and `predicted`, which is 1 if the score is at least `threshold` and 0 otherwise.

    The score depends only on the text, which is never truncated. Null or empty text scores 0. Rows are
    processed independently, so duplicate rows and null ids are preserved.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents that `score_toxicity` would flag, leaving all columns unchanged."""
    return docs.filter(model.score() < threshold)


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the corpus labels, excluding the holdout set (see `held_out`)."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
