"""Detect and mask PII with weak supervision, using only built-in Spark SQL functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts
each combination of votes across the corpus. From that small table, expectation-maximisation (EM)
estimates each labeler's reliability without labelled data (Dawid and Skene, 1979). The resulting soft
labels train a logistic regression span classifier, whose weights are inlined in the query plan as
literals. Inference is then a single projection with no shuffle.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from netweir.functions.numbers import trunc_div
from netweir.llm.arrays import let, prefix_scan
from netweir.llm.boosting import sigmoid
from netweir.llm.corpus import read_table, sanitize_text
from netweir.llm.pii_labelers import (
    CONTEXT_CHARS,
    LABELERS,
    CANDIDATE_MATCHERS,
    TRAIT_PATTERNS,
)

# Priors: 20% of candidates are PII and each labeler is 75% accurate. Two positive votes are then enough
# to accept a candidate; a single vote is enough only if its labeler is estimated to be more reliable.
_PRIOR_LOG_ODDS = math.log(1 / 4)
_PRIOR_RELIABILITY = 0.75
_PRIOR_VOTES = 20
# At a reliability of 0.5, a vote has zero weight.
_RELIABILITY_RANGE = (0.5, 0.98)
_UNCONTRADICTED_RELIABILITY = 0.72
_EM_STEPS = 50
_NEWTON_STEPS = 25
_L2_PENALTY = 10.0
_HIDDEN_VOTE_WEIGHT = 0.05
_BLOCK_CHARS = 1024


def _find_candidates(
    text: Column, build_candidate: Callable[[int, Column, Column, Column], Column]
) -> Column:
    """Return an array with `build_candidate(matcher_idx, start, end, features)` for each candidate in `text`.

    The features are the labeler votes followed by the `TRAIT_PATTERNS` flags. Offsets are computed from the
    cumulative lengths of preceding matches and gaps, which avoids rescanning the text for each match.
    """

    def apply_matcher(matcher_idx: int, text: Column) -> Column:
        matcher = CANDIDATE_MATCHERS[matcher_idx]
        context_chars = lit(CONTEXT_CHARS)

        def featurize_matches(
            matches: Column, gaps: Column, end_offsets: Column
        ) -> Column:
            def to_candidate(match: Column, idx: Column) -> Column:
                before = right(gaps[idx], context_chars)
                after = left(gaps[idx + 1], context_chars)
                traits = array(
                    *[
                        match.rlike(pattern).cast("int")
                        for pattern in TRAIT_PATTERNS.values()
                    ]
                )
                features = concat(matcher.votes(match, before, after), traits)
                return build_candidate(
                    matcher_idx,
                    end_offsets[idx + 1] - length(match),
                    end_offsets[idx + 1],
                    features,
                )

            return transform(matches, to_candidate)

        def locate_matches(matches: Column, gaps: Column) -> Column:
            segment_lengths = transform(
                matches, lambda match, idx: length(gaps[idx]) + length(match)
            )
            return let(
                prefix_scan(segment_lengths, operator.add),
                lambda end_offsets: featurize_matches(matches, gaps, end_offsets),
            )

        def locate_if_nonempty(matches: Column) -> Column:
            return when(
                size(matches) > 0,
                let(split(text, matcher.pattern), partial(locate_matches, matches)),
            )

        return let(
            regexp_extract_all(text, lit(matcher.pattern), 0), locate_if_nonempty
        )

    def concat_non_null(arrays: list[Column]) -> Column:
        return flatten(array_compact(array(*arrays)))

    def apply_triggered_matchers(trigger: str, text: Column) -> Column:
        matcher_indices = [
            idx
            for idx, matcher in enumerate(CANDIDATE_MATCHERS)
            if matcher.trigger == trigger
        ]
        return when(
            text.rlike(trigger),
            concat_non_null([apply_matcher(idx, text) for idx in matcher_indices]),
        )

    triggers = dict.fromkeys(matcher.trigger for matcher in CANDIDATE_MATCHERS)
    return let(
        text,
        lambda text: concat_non_null(
            [apply_triggered_matchers(trigger, text) for trigger in triggers]
        ),
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, weighting the rows of `votes` by `counts`.

    On its own, the low class prior would downweight two labelers that always agree until their matches go
    unmasked. A first EM pass therefore also learns the prior, which scores labelers by mutual agreement.
    Its estimates, capped at `_UNCONTRADICTED_RELIABILITY`, are the lower bounds for the second pass.
    """
    voted_counts = counts * votes.any(axis=1)
    min_reliability, max_reliability = _RELIABILITY_RANGE

    def run_em(lower_bounds: np.ndarray | float, fit_prior: bool) -> np.ndarray:
        reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
        prior = _PRIOR_LOG_ODDS
        for _ in range(_EM_STEPS):
            pii_probs = sigmoid(prior + votes @ _log_odds(reliabilities))
            expected_correct = (counts * pii_probs) @ (votes > 0) + (
                counts * (1 - pii_probs)
            ) @ (votes < 0)
            accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            reliabilities = accuracies.clip(lower_bounds, max_reliability)
            if fit_prior:
                expected_positives = voted_counts @ pii_probs + _PRIOR_VOTES * sigmoid(
                    np.array(_PRIOR_LOG_ODDS)
                )
                prior = _log_odds(
                    expected_positives / (voted_counts.sum() + _PRIOR_VOTES)
                )
        return reliabilities

    agreement_estimates = run_em(min_reliability, fit_prior=True)
    return run_em(
        agreement_estimates.clip(max=_UNCONTRADICTED_RELIABILITY), fit_prior=False
    )


def _fit_classifier(
    features: np.ndarray, counts: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights, with the bias last. With no examples, return the label model's weights.

    Each example is augmented with copies that mask one vote, so the classifier learns to use a span's traits
    when a labeler abstains. Counts are log-scaled so that rare combinations still influence the fit.
    """
    prior_weights = np.concatenate(
        [_log_odds(reliabilities), np.zeros(len(TRAIT_PATTERNS)), [_PRIOR_LOG_ODDS]]
    )
    design_matrix = np.column_stack([features, np.ones(counts.size)])
    masks = 1 - np.eye(len(LABELERS) + 1, prior_weights.size, k=-1)
    examples = (masks[:, None] * design_matrix).reshape(-1, prior_weights.size)
    targets = np.tile(sigmoid(design_matrix @ prior_weights), len(masks))
    sample_weights = np.outer(
        [1, *[_HIDDEN_VOTE_WEIGHT] * len(LABELERS)], np.log1p(counts)
    ).ravel()
    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(examples @ weights)
        gradient = examples.T @ (sample_weights * (targets - probs)) - _L2_PENALTY * (
            weights - prior_weights
        )
        neg_hessian = (
            examples.T * (sample_weights * probs * (1 - probs))
        ) @ examples + _L2_PENALTY * np.eye(prior_weights.size)
        weights = weights + np.linalg.solve(neg_hessian, gradient)
    return weights


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for each matcher in `CANDIDATE_MATCHERS`."""

    reliabilities: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, docs_df: DataFrame) -> SpanModel:
        """Fit on all candidates in the corpus. Collects at most 3^6 * 2^5 counts per matcher to the driver."""

        def build_group_key(
            matcher_idx: int, start: Column, end: Column, features: Column
        ) -> Column:
            return array_prepend(features, matcher_idx)

        candidates_df = docs_df.select(
            explode_outer(_find_candidates(sanitize_text(), build_group_key)).alias(
                "evidence"
            )
        )
        rows = sorted(
            [*row.evidence, row["count"]]
            for row in candidates_df.groupBy("evidence").count().collect()
            if row[0]
        )
        count_table = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(TRAIT_PATTERNS) + 2
        )
        model = cls([], [])
        for matcher_idx in range(len(CANDIDATE_MATCHERS)):
            matcher_rows = count_table[count_table[:, 0] == matcher_idx]
            features, counts = matcher_rows[:, 1:-1], matcher_rows[:, -1]
            model.reliabilities.append(
                estimate_reliabilities(features[:, : len(LABELERS)], counts)
            )
            model.weights.append(
                _fit_classifier(features, counts, model.reliabilities[-1])
            )
        return model

    def spans(self, text: Column) -> Column:
        """Return the PII spans in `text` as structs of `kind`, `start`, `end` and `base`, sorted by start.

        Offsets are in code points and `end` is exclusive. Base spans are always kept, even if they overlap.
        Spans accepted by the classifier are dropped if they are contained in an earlier span.
        """

        def classify_candidate(
            matcher_idx: int, start: Column, end: Column, features: Column
        ) -> Column:
            matcher, (*weights, bias) = (
                CANDIDATE_MATCHERS[matcher_idx],
                self.weights[matcher_idx].tolist(),
            )
            if matcher.base:
                is_pii = features[LABELERS.index("checksum")] >= 0
            else:
                terms = zip_with(
                    features, lit(weights), lambda value, weight: value * weight
                )
                is_pii = aggregate(terms, lit(bias), lambda acc, term: acc + term) > 0
            fields = {
                "start": start,
                "order": matcher_idx,
                "end": end,
                "kind": matcher.kind,
                "base": matcher.base,
            }
            return when(
                is_pii,
                struct(*[lit(value).alias(name) for name, value in fields.items()]),
            )

        def drop_nested_spans(spans: Column) -> Column:
            def filter_by_coverage(covered_offsets: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, idx: span.base | (span.end > covered_offsets[idx]),
                )

            return let(_covered_offsets(spans), filter_by_coverage)

        def select_output_fields(span: Column) -> Column:
            return struct(
                *[span[name].alias(name) for name in ("kind", "start", "end", "base")]
            )

        return transform(
            let(
                sort_array(array_compact(_find_candidates(text, classify_candidate))),
                drop_nested_spans,
            ),
            select_output_fields,
        )


def _covered_offsets(spans: Column) -> Column:
    """Return the running maximum end offset before each of the sorted spans, and after the last one."""
    return prefix_scan(transform(spans, lambda span: span.end), greatest)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as `<EMAIL>`, or return null if there are none. Overlapping spans share a tag."""

    def build_masked_text(
        spans: Column, blocks: Column, covered_offsets: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Calling `substr` on the full text would rescan code points from the beginning for every span.
            block_indices = sequence(
                trunc_div(start, _BLOCK_CHARS), trunc_div(end - 1, _BLOCK_CHARS)
            )
            block_text = array_join(
                transform(block_indices, lambda idx: blocks[idx]), ""
            )
            return when(
                end > start, substr(block_text, start % _BLOCK_CHARS + 1, end - start)
            )

        def render_segment(span: Column, idx: Column) -> Column:
            tag = when(
                span.start >= covered_offsets[idx],
                concat(lit("<"), upper(span.kind), lit(">")),
            )
            return concat_ws("", slice_text(covered_offsets[idx], span.start), tag)

        return concat_ws(
            "",
            transform(spans, render_segment),
            substr(text, element_at(covered_offsets, -1) + 1),
        )

    def mask_if_nonempty(spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        masked_text = let(
            blocks,
            lambda blocks: let(
                _covered_offsets(spans), partial(build_masked_text, spans, blocks)
            ),
        )
        return when(size(spans) > 0, masked_text)

    return let(spans, mask_if_nonempty)


def detect_pii(docs_df: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add or replace a `spans` column with the PII in `text`. If `model` is omitted, fit one on `docs_df`.

    Null or empty texts have no spans, and there is no length limit. Spans with the same start are ordered
    email, ip, card, phone, then classifier spans. Rows are processed independently, so duplicates and null
    ids are preserved.
    """
    return docs_df.withColumn(
        "spans", (model or SpanModel.fit(docs_df)).spans(sanitize_text())
    )


def mask_pii(docs_df: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return all documents with the spans found by `detect_pii` replaced by tags, updating `n_chars` if present.

    Null texts, texts without PII and all other columns are left unchanged.
    """
    text = sanitize_text()
    masked_text = mask_spans(text, (model or SpanModel.fit(docs_df)).spans(text))
    masked_df = docs_df.select(struct("*").alias("row"), masked_text.alias("clean"))
    row = col("row").withField("text", coalesce("clean", "row.text"))
    if "n_chars" in docs_df.columns:
        row = row.withField(
            "n_chars",
            coalesce(
                length("clean").cast(dict(docs_df.dtypes)["n_chars"]), "row.n_chars"
            ),
        )
    return masked_df.select(row.alias("row")).select("row.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the rule-based (base) spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.base & (span.kind == kind)))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_base_spans(matcher.kind)
            for matcher in CANDIDATE_MATCHERS
            if matcher.base
        ],
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
