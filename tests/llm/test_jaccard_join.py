"""Tests for the Jaccard similarity join and its signature trees, checked against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from mentionlake.llm import signature_tree
from mentionlake.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_link_counts,
)
from mentionlake.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from tests.compare import assert_matches_sql, sorted_tuples
from tests.llm.corpus import documents, random_text


def reference_shingle_sets(texts: dict[int, str], width: int) -> dict[int, set]:
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        sets[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
    return sets


def reference_components(
    texts: dict[int, str], width: int, threshold_percent: int
) -> list[tuple]:
    sets = reference_shingle_sets(texts, width)
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in texts)


def near_duplicate_texts() -> dict[int, str]:
    """Generate texts with similarities above and below the threshold.

    Includes star- and chain-shaped clusters, truncated copies and texts that share a passage.
    """
    rng, texts = random.Random(6), []
    for seed, (length, num_copies) in enumerate(
        [(2, 3), (9, 9), (34, 30), (66, 60), (130, 60), (260, 40)]
    ):
        original = latest = random_text(length, seed).split()
        for _ in range(num_copies):
            words = list(rng.choice([original, latest]))
            for _ in range(rng.randint(0, 1 + length // 40)):
                words[rng.randrange(len(words))] = random_text(1, rng.random())
            latest = words
            texts.append(
                " ".join(words[: len(words) - rng.choice([0, 0, 1, length // 10])])
            )
    texts += [
        f"{random_text(60, 99)} {random_text(n % 12, 100 + n)}" for n in range(50)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, crowd, tile", [(3, 90, 16, 512), (5, 80, 10**6, 4), (2, 55, 2, 3)]
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, crowd, tile):
    monkeypatch.setattr("mentionlake.llm.jaccard_join.CROWD", crowd)
    monkeypatch.setattr("mentionlake.llm.jaccard_join.TILE_SETS", tile)
    texts = near_duplicate_texts()
    components_df = jaccard_components(
        documents(spark, texts.items()), width, percent / 100
    )
    assert sorted_tuples(components_df) == reference_components(texts, width, percent)


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("mentionlake.llm.jaccard_join.TILE_SETS", 8)
    rows = list(near_duplicate_texts().items())
    rows += [rows[0], (None, rows[1][1].upper()), (2, rows[3][1]), (-1, None), (-2, "")]
    sets = reference_shingle_sets(
        {n: text or "" for n, (_, text) in enumerate(rows)}, 3
    )
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]) > 0
    ]
    counts = Counter(node for link in links for node in link)
    link_counts_df = jaccard_link_counts(documents(spark, rows), 3, 0.9)
    assert Counter(sorted_tuples(link_counts_df)) == Counter(
        (doc_id, counts[n]) for n, (doc_id, _) in enumerate(rows)
    )


def test_traversal_prunes_node_pairs_without_false_negatives(monkeypatch):
    rng, sets = random.Random(7), []
    for size in range(40, 440, 10):
        tokens = rng.sample(range(1 << 20), size)
        sets += [set(tokens), set(tokens[rng.randrange(size // 4) :])]
    leaves = [
        signature_tree.build_leaf(
            n,
            len(s),
            len(s),
            None,
            sum({1 << t % 4096 for t in s}).to_bytes(512, "little"),
            256,
        )
        for n, s in enumerate(sets)
    ]
    bound_calls = []
    overlap_bound = signature_tree.most_overlap
    monkeypatch.setattr(
        signature_tree,
        "most_overlap",
        lambda a, b: bound_calls.append(a) or overlap_bound(a, b),
    )
    tree = signature_tree.build_tree(leaves)
    threshold = Fraction(9, 10)
    candidates = [
        tuple(sorted(pair))
        for pair in signature_tree.candidate_pairs(tree, tree, threshold)
    ]
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert (
        similar_pairs
        and sorted(candidates) == sorted(similar_pairs)
        and len(bound_calls) < len(pairs) / 3
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = random_text(80, 3)
    rows = [
        (4, text),
        (2, f"{text} x"),
        (2, f"{text} x"),
        (5, "other"),
        (6, None),
        (None, text),
        (None, "y"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, text),
        (None, "y"),
        (2, f"{text} x"),
        (5, "other"),
        (6, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, samples):
    assert_matches_sql(
        similar_documents(spark, samples), samples, SIMILAR_DOCUMENTS_SQL
    )
