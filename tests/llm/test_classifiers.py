"""Tests for gradient-boosted trees and the toxicity and quality filters built on them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import batched, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from netweir.llm import toxicity
from netweir.llm.boosting import GradientBooster, IsotonicCalibrator
from netweir.llm.corpus import (
    get_consistent_labels,
    sample_labelled_documents,
    read_table,
)
from netweir.llm.quality import (
    COUNT_COLUMNS,
    QualityModel,
    score_quality,
    quality_verdicts,
    compute_text_counts,
)
from netweir.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
)
from netweir.sources.datasets import create_local_table
from tests.compare import as_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_random_text,
    records,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT"


def test_booster_learns_interaction_and_margins_match_tree_traversal():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (
        (features[:, 0] > 0.3) & (features[:, 1] < 0.6) | (features[:, 2] > 0.9)
    ).astype(int)
    model = GradientBooster().fit(features[:2000], labels[:2000], [0, 0, 0])
    assert np.mean((model.margins(features[2000:]) > 0) == labels[2000:]) > 0.97

    def traverse_tree(row: np.ndarray, tree: int) -> float:
        node = 0
        while node < 7:
            node = 2 * node + (
                2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1
            )
        return model.leaf_value[tree, node - 7]

    expected = [
        model.bias + sum(traverse_tree(row, tree) for tree in range(40))
        for row in features[:20]
    ]
    assert np.allclose(model.margins(features[:20]), expected)


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1]
        > rng.normal(size=2000)
    ).astype(int)
    model = GradientBooster(depth=4).fit(features, labels, [1, -1, 0])
    for column, direction in enumerate([1, -1]):
        margins = [
            model.margins(np.where(np.arange(3) == column, value, features))
            for value in np.linspace(0, 1, 30)
        ]
        deltas = direction * np.diff(margins, axis=0)
        assert deltas.min() >= -1e-12 and deltas.max() > 0


def test_isotonic_regression_pools_adjacent_violators():
    calibrator = IsotonicCalibrator.fit(
        np.array([0.0, 1, 2, 3, 3, 5]), np.array([0, 1, 0, 1, 1, 1])
    )
    assert calibrator(np.array([-9, 0.75, 1.5, 9])).tolist() == [0, 0.25, 0.5, 1]


def test_features_detect_obfuscation_and_second_person_proximity():
    # Synthetic insults, some deliberately misspelt.
    texts = [
        "you are an 1D10T!!",
        "what an i.d.i.o.t",
        "so stuuupid you",
        "you",
        "moron",
        "some grobnaks, here",
        "",
    ]
    features = Lexicon(pa.array(["grob"]), np.array([0.9])).features(pa.array(texts))
    by_name = dict(zip(toxicity.FEATURES, features.T.tolist()))
    assert by_name["insult_density"] == [1 / 4, 1 / 3, 1 / 3, 0, 1, 0, 0]
    assert by_name["obfuscation_rate"] == [1 / 4, 1 / 3, 1 / 3, 0, 0, 0, 0]
    assert by_name["second_person_proximity"] == [1 / 12, 0, 1 / 3, 0, 0, 0, 0]
    assert by_name["density_from_lift_0.8"] == [0, 0, 0, 0, 0, 1 / 3, 0]
    assert by_name["capital_rate"][0] == by_name["exclamation_rate"][0] == 1 / 4


def make_toxic_text(seed: int) -> str:
    # The insults are invented words, so the model can only learn them from the labels.
    insults = [
        f"grob{suffix}"
        for suffix in random.Random(seed).choices(["nak", "ling", "ster", "ish"], k=3)
    ]
    return " ".join([make_random_text(seed, 60), *insults])


def test_toxicity_model_learns_new_insults_and_scores_edge_cases(spark):
    examples = [
        (
            100 + seed,
            make_toxic_text(seed) if seed % 5 == 0 else make_random_text(seed, 60),
        )
        for seed in range(400)
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in examples]
    edge_case_labels = [
        (None, 1, 1),
        (0, 1, 0),
        (1, 1, None),
        (3, 1, 0),
        (4, 1, 0),
        (4, 1, 1),
        (5, 1, 0),
        (9999, 1, 1),
    ]
    rows = make_edge_case_rows(
        make_toxic_text(1000), make_random_text(1001, 60) + " grobface grobhead grobber"
    )
    model = ToxicityModel.fit(
        make_documents(spark, examples + rows),
        create_local_table(spark, labels * 2 + edge_case_labels, LABELS_SCHEMA),
    )
    scored = records(
        score_toxicity(make_documents(spark, rows), model),
        "doc_id",
        "text",
        "score",
        "predicted",
    )
    assert [(row["doc_id"], row["predicted"]) for row in scored] == [
        (n, "grob" in (text or "")) for n, text in rows
    ]
    assert (
        all(0 <= row["score"] <= 1 for row in scored)
        and scored[0]["score"] == scored[1]["score"] == 0
    )
    non_toxic_df = drop_toxic(make_documents(spark, rows), model).select(
        "doc_id", "score"
    )
    assert as_rows(non_toxic_df) == [
        (row["doc_id"], "theirs") for row in scored if not row["predicted"]
    ]


def test_lexicon_keeps_all_predictive_words_and_drops_redundant_stems(spark):
    # The synthetic insults share no stems, so each stem's lift comes from a single word.
    words = [
        "".join(prefix) + "xy"
        for prefix in product(
            *[map(chr, range(n, n + 38)) for n in (20000, 21000, 22000)]
        )
    ]
    toxic_texts = [" ".join(batch * 3) for batch in batched(words, 20)]
    docs = make_documents(
        spark, enumerate(toxic_texts + ["kind words"] * 3 * len(toxic_texts))
    )
    labels = create_local_table(
        spark,
        [(n, None, int(n < len(toxic_texts))) for n in range(4 * len(toxic_texts))],
        LABELS_SCHEMA,
    )
    learned_terms = ToxicityModel.fit(
        docs, labels, sample_size=200
    ).lexicon.terms.to_pylist()
    assert len(learned_terms) == len(words)
    assert set(learned_terms) == {f"{word} " for word in words}


def test_only_base_rules_reject_documents_when_trained_without_labels(spark):
    docs = make_documents(spark, make_edge_case_rows())
    empty_docs = make_documents(spark, [])
    labels = create_local_table(spark, [], LABELS_SCHEMA)
    toxicity_model = ToxicityModel.fit(empty_docs, labels)
    quality_model = QualityModel.fit(empty_docs, labels)
    assert set(as_rows(score_toxicity(docs, toxicity_model).select("score"))) == {(0,)}
    assert set(
        as_rows(score_quality(docs, quality_model).select("base_failed", "kept"))
    ) == {(True, False), (False, True)}
    assert (
        as_rows(score_toxicity(empty_docs, toxicity_model))
        == as_rows(score_quality(empty_docs, quality_model))
        == []
    )


def test_detects_held_out_toxic_documents(spark, large_dir):
    true_labels = dict(read_stored_rows(large_dir, "labels", ["doc_id", "toxic"]))
    scored = records(toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    confusion = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    )
    assert confusion[1, 1] >= 10 * max(confusion[1, 0], confusion[0, 1], 1)


def test_sample_is_bounded_and_skips_conflicting_or_null_labels(spark):
    labels = [
        (1, 1, 1),
        (1, 0, 1),
        (2, None, 1),
        *((doc_id, 1, 0) for doc_id in range(3, 9)),
    ]
    consistent_labels = get_consistent_labels(
        create_local_table(spark, labels, LABELS_SCHEMA), "quality"
    )
    sample = sample_labelled_documents(
        make_documents(spark, [(doc_id, "text") for doc_id in range(9)]),
        consistent_labels,
        4,
    )
    assert len(ids := as_rows(sample.select("doc_id"))) == 4 and min(ids) >= (3,)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "é#", *"\n\r \xa0\x1c"])).map("".join),
        max_size=5,
    )
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*[counts[name].tolist() for name in COUNT_COLUMNS])) == list(
        map(plain_counts, texts)
    )


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    def distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    rows = make_edge_case_rows(
        distinct_words(49),
        distinct_words(50),
        "x " * 25 + distinct_words(25),
        "x " * 26 + distinct_words(25),
    )
    docs = make_documents(spark, rows)
    model = QualityModel.fit(
        docs,
        create_local_table(
            spark, [(doc_id, 1, 0) for doc_id, _ in rows], LABELS_SCHEMA
        ),
    )
    scored = as_rows(
        score_quality(docs, model).select("doc_id", *COUNT_COLUMNS, "kept")
    )
    assert [row[:-1] for row in scored] == [
        (doc_id, *plain_counts(text)) for doc_id, text in rows
    ]
    assert [row[0] for row in scored if row[-1]] == [10, 12, 13]


def test_quality_model_generalises_to_held_out_documents(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_table(spark, large_dir, "labels")
    model = QualityModel.fit(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion = Counter(
        as_rows(held_out_df.filter("NOT base_failed").select("quality", "kept"))
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )


def test_quality_job_computes_counts_for_every_document(spark, small_dir):
    expected = [
        (doc_id, *plain_counts(text))
        for doc_id, text in read_stored_rows(small_dir, "documents", ["doc_id", "text"])
    ]
    assert sorted(
        as_rows(quality_verdicts(spark, small_dir).select("doc_id", *COUNT_COLUMNS))
    ) == sorted(expected)
