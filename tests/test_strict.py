"""Tests comparing strict load mode with a sequential reference implementation."""

import random
from itertools import groupby

import pytest
from mentionlake.queries import expand_sql
from mentionlake.queries import loading as queries
from tests.compare import assert_same_rows, read_rows, run_sql


def reference_page_cutoffs(items, seen_urls):
    """Return the position of each page's first invalid or duplicate item, or None if there is none.

    `items` must be sorted `(page_id, item_pos, url, error)` tuples. Adds accepted URLs to `seen_urls` in place.
    """
    cutoffs = {}
    for page_id, position, url, error in items:
        if cutoffs.setdefault(page_id, None) is not None:
            continue
        if error or url is not None and url in seen_urls:
            cutoffs[page_id] = position
        else:
            seen_urls.add(url)
    return cutoffs


def make_items(pages):
    return [
        (page_id, position, url, "too_long" if url == "bad" else None)
        for page_id, urls in enumerate(pages)
        for position, url in enumerate(urls)
    ]


def make_chained_pages(length, prefix="u"):
    return [[f"{prefix}{n}", f"{prefix}{n + 1}"] for n in range(length)]


def stored_urls(data_dir, channel):
    return {row["url"] for row in read_rows(data_dir, f"{channel}_mentions")}


def test_abort_on_first_error_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    sql = "WITH $staged SELECT page_id, item_pos, url, NOT accepted FROM staged WHERE channel = 'news'"
    items = sorted(run_sql(data_dir, expand_sql(sql))[1])
    final_urls = stored_urls(data_dir, "news")
    cutoffs = reference_page_cutoffs(items, final_urls)
    expected = []
    for page_id, rows in groupby(items, lambda item: item[0]):
        rows, cutoff = list(rows), cutoffs[page_id]
        if cutoff is None:
            expected.append((page_id, None, None, len(rows), 0, 0))
            continue
        loaded_count = sum(position < cutoff for _, position, _, _ in rows)
        reason, dropped_rows = (
            "invalid" if rows[loaded_count][3] else "duplicate"
        ), rows[loaded_count + 1 :]
        lost_count = sum(
            not invalid and (url is None or url not in final_urls)
            for _, _, url, invalid in dropped_rows
        )
        expected.append(
            (page_id, cutoff, reason, loaded_count, len(dropped_rows), lost_count)
        )
    assert_same_rows(queries.abort_on_first_error(spark, str(data_dir)), expected)
