"""Tests for the graph operators and reports against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import regex
from mentionlake.plans import networks
from mentionlake.queries import reports
from tests import build
from tests.build import ago, make_df
from tests.compare import assert_same_rows, read_rows, sorted_tuples


def components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_page_rank(edges, iterations=20):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(rank[node] for node in nodes if not out_degree[node])
        next_rank = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_rank[dst] += 0.85 * rank[src] / out_degree[src]
        rank = next_rank
    return [(node, in_degree[node], rank[node]) for node in nodes]


def test_repost_parent_is_latest_strictly_earlier_linked_post(spark):
    posts_df = build.social(
        spark,
        {"url": "https://a", "created_at": ago(hours=9)},
        {"url": "https://b", "created_at": ago(hours=8)},
        {"url": "https://b", "created_at": ago(hours=8)},
        {
            "url": "https://c",
            "created_at": ago(hours=7),
            "content": "https://a https://b https://c",
        },
        {"url": "https://a", "created_at": ago(hours=6), "content": "see\nhttps://c"},
        {"created_at": None, "content": "https://a"},
        {"created_at": ago(hours=1), "content": "https://a?x (https://a)"},
    )
    assert sorted_tuples(networks.repost_cascades(posts_df)) == [
        (2, None, 2, 0, 3),
        (4, 2, 2, 1, 3),
        (5, 4, 2, 2, 3),
    ]


def test_graph_reports_are_empty_without_edges(spark):
    posts_df = build.social(
        spark, {"author": "ann", "content": "u/ann", "title": "short"}
    )
    assert networks.repost_cascades(posts_df).isEmpty()
    assert networks.author_influence(posts_df, iterations=2).isEmpty()
    assert networks.promotion_rings(posts_df).isEmpty()


def authored_posts(data_dir):
    posts = read_rows(data_dir, "social_mentions")
    return [post for post in posts if post["author"] not in (None, "[deleted]")]


def test_author_influence(spark, data_root):
    edges = {
        (post["author"], match[1])
        for post in authored_posts(data_root / "sf0.01")
        for token in (post["content"] or "").split()
        if (match := regex.match(r"u/([A-Za-z0-9_-]+)", token))
        and match[1] != post["author"]
    }
    assert_same_rows(
        reports.author_influence(spark, str(data_root / "sf0.01")),
        reference_page_rank(edges),
    )


def test_promotion_rings(spark, data_root):
    authors_by_title = defaultdict(list)
    for post in authored_posts(data_root / "sf0.01"):
        terms = regex.findall(r"[\p{L}\p{N}]+", post["title"] or "")
        if len(terms) >= 7:
            authors_by_title[" ".join(terms).lower()].append(post["author"])
    shared_title_groups = [
        authors for authors in authors_by_title.values() if len(set(authors)) > 1
    ]
    rings = components(
        (a, b) for authors in shared_title_groups for a in authors for b in authors
    )
    post_counts = Counter(
        author for authors in shared_title_groups for author in authors
    )
    expected = [
        (a, min(ring), len(ring), post_counts[a])
        for a, ring in rings.items()
        if len(ring) >= 3
    ]
    assert expected
    assert_same_rows(
        reports.promotion_rings(spark, str(data_root / "sf0.01")), expected
    )
