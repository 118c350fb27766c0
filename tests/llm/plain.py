"""Naive reference implementations and checks for deduplication and sequence packing."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
from tokenizers import Tokenizer

from netweir.llm.corpus import tokenizer_file
from netweir.llm.shingles import JaccardSimilarity

WORD_TOKENIZER_PATH = tokenizer_file("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(str(WORD_TOKENIZER_PATH))


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), not rank)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def shingle_set(text: str | None, width: int) -> set[tuple]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall("[^ \t-\r]+", lowered)
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def reference_near_dedup(rows: list[tuple], similarity: JaccardSimilarity) -> Counter:
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    sets = [shingle_set(text, similarity.words) for _, text in rows]
    labels = np.arange(len(rows))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and (overlap := len(sets[i] & sets[j])):
            if 100 * overlap >= similarity.percent * (
                len(sets[i]) + len(sets[j]) - overlap
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    component_sizes = Counter(labels.tolist())
    return Counter(
        (
            rows[index][0],
            len(sets[index]),
            rows[label][0],
            component_sizes[label],
            index == label,
        )
        for index, label in enumerate(labels.tolist())
    )


def reference_similarity_links(
    rows: list[tuple], similarity: JaccardSimilarity
) -> tuple[Counter, Counter]:
    """Group documents with identical shingle sets into classes and return the members and similar class pairs."""
    ids, texts = zip(*sorted(rows, key=lambda row: id_sort_key(row[0])))
    sets = [shingle_set(text, similarity.words) for text in texts]
    representatives = [
        sets.index(shingles) if shingles else index
        for index, shingles in enumerate(sets)
    ]
    link_counts, pairs = Counter(), Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        union = len(sets[i]) + len(sets[j]) - overlap
        if overlap and 100 * overlap >= similarity.percent * union:
            link_counts.update([i, j])
            if (representatives[i], representatives[j]) == (i, j):
                pairs[ids[i], ids[j], overlap / union] += 1
    return (
        Counter(
            (ids[k], len(sets[k]), ids[rep], link_counts[k])
            for k, rep in enumerate(representatives)
        ),
        pairs,
    )


def token_ids(text: str | None) -> np.ndarray:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_sizes(chunks: list[dict]) -> list[tuple[int, int]]:
    """Return each sequence's token count and context size, asserting that its chunks are contiguous from 0 and fit."""
    by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        by_sequence[chunk["sequence_id"]].append(chunk)
    sizes = []
    for sequence in by_sequence.values():
        *starts, total = accumulate((chunk["length"] for chunk in sequence), initial=0)
        assert (
            starts == [chunk["offset"] for chunk in sequence]
            and total <= sequence[0]["context_size"]
        )
        sizes.append((total, sequence[0]["context_size"]))
    return sizes


def assert_all_tokens_preserved(chunks: list[dict], rows: list[tuple]) -> None:
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = token_ids(text).tolist()
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for chunk in chunks:
        ids = np.frombuffer(chunk["token_ids"], "<u4").tolist()
        assert len(ids) == chunk["length"] > 0
        actual.update(
            (chunk["doc_id"], chunk["doc_tokens"], *token)
            for token in enumerate(ids, chunk["start"])
        )
    assert actual == expected
