"""Graph analysis of posts: repost cascades, account mentions and duplicate titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull

from mentionlake.functions.text import (
    author_or_null,
    links,
    extract_mentioned_accounts,
    terms,
)
from mentionlake.operators.graph import connected_components, find_roots, page_rank
from mentionlake.operators.ordered import as_of_join
from mentionlake.operators.skew import salted_join
from mentionlake.scratch import materialize


def repost_cascades(social: DataFrame) -> DataFrame:
    """Return every repost and reposted post, with the root post of its link chain.

    A post's parent is the latest strictly earlier post whose URL it links to. Ties are broken by
    the lowest id.
    """
    dated_posts = social.filter("created_at IS NOT NULL")
    outbound_links = materialize(
        dated_posts.filter(col("content").contains("https://")).select(
            "id", "created_at", explode(links("content")).alias("url")
        )
    )
    # Bitwise NOT reverses the id order, so the maximum match has the lowest id.
    posts_with_url = dated_posts.filter("url IS NOT NULL").selectExpr(
        "url", "created_at", "~id AS reversed_id"
    )
    link_targets = materialize(
        salted_join(posts_with_url, outbound_links.select("url").distinct(), ["url"])
    )
    parents = (
        as_of_join(outbound_links, link_targets, "url", "created_at", allow_equal=False)
        .filter("match IS NOT NULL")
        .groupBy(expr("id AS node"))
        .agg(expr("~max(match).reversed_id AS parent"))
    )
    reposts = find_roots(parents)
    cascade_sizes = reposts.groupBy("root").agg(expr("count(*) + 1 AS cascade_size"))
    roots = cascade_sizes.selectExpr("*", "root AS node", "0 AS depth")
    return (
        salted_join(reposts, cascade_sizes, ["root"])
        .unionByName(roots, allowMissingColumns=True)
        .selectExpr(
            "node AS id",
            "parent AS parent_id",
            "root AS root_id",
            "depth",
            "cascade_size",
        )
    )


def author_influence(social: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of every account in the graph of `u/name` mentions."""
    edges = (
        social.filter(col("content").contains("u/"))
        .select(
            author_or_null().alias("source"),
            explode(extract_mentioned_accounts("content")).alias("target"),
        )
        .filter("source <> target")
        .distinct()
    )
    return page_rank(edges, iterations).toDF("account", "named_by", "influence")


def promotion_rings(
    social: DataFrame, min_terms: int = 7, min_authors: int = 3
) -> DataFrame:
    """Find connected components of authors who posted the same long titles.

    Each author of a title is linked to its lexicographically smallest author rather than to every
    other one, which yields the same components with a linear number of edges.
    """
    titles = social.filter(isnotnull(author_or_null())).select(
        "author", terms("title").alias("terms")
    )
    long_title_expr = f"IF(size(terms) >= {int(min_terms)}, array(lower(concat_ws(' ', terms))), NULL)"
    author_titles = materialize(
        titles.selectExpr("author", f"explode({long_title_expr}) AS wording")
        .groupBy("wording", "author")
        .agg(count("*").alias("posts"))
    )
    shared_titles = (
        author_titles.groupBy("wording").count().filter("count > 1").drop("count")
    )
    shared_title_authors = materialize(
        salted_join(author_titles, shared_titles, ["wording"])
    )

    hub_authors = shared_title_authors.groupBy("wording").agg(
        F.min("author").alias("b")
    )
    edges = salted_join(shared_title_authors, hub_authors, ["wording"]).selectExpr(
        "author AS a", "b"
    )
    members = connected_components(edges).toDF("author", "ring")
    ring_sizes = members.groupBy("ring").agg(count("*").alias("ring_size"))
    post_counts = shared_title_authors.groupBy("author").agg(
        F.sum("posts").alias("pasted_posts")
    )
    return (
        salted_join(
            members, ring_sizes.filter(f"ring_size >= {int(min_authors)}"), ["ring"]
        )
        .join(post_counts, "author")
        .select("author", "ring", "ring_size", "pasted_posts")
    )
