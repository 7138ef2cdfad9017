"""Signature trees over sets, with a dual-tree traversal that finds candidate pairs for a similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple


class Node(NamedTuple):
    """A tree node with the signature and bounds of all sets in its subtree.

    `bitmap` is the OR of their token bitmaps, and `hidden` is the maximum number of tokens any set lost to bit
    collisions. Set sizes range from `smallest` to `largest`, and `reach` is an upper bound on token overlap.
    `group` is the connected component that all the sets are already known to belong to, if any.
    """

    bitmap: int
    hidden: int
    smallest: int
    largest: int
    reach: int
    group: int | None
    children: tuple["Node", ...] = ()
    set_id: int | None = None


def build_leaf(
    set_id: int,
    size: int,
    max_overlap: int,
    group: int | None,
    bitmap: bytes,
    width: int,
) -> Node:
    """Build the leaf for one set, OR-folding its bitmap to `width` bytes. `width` must divide the bitmap length."""
    bits = 0
    for start in range(0, len(bitmap), width):
        bits |= int.from_bytes(bitmap[start : start + width], "little")
    return Node(
        bits, size - bits.bit_count(), size, size, max_overlap, group, set_id=set_id
    )


def _merge_nodes(a: Node, b: Node) -> Node:
    return Node(
        a.bitmap | b.bitmap,
        max(a.hidden, b.hidden),
        min(a.smallest, b.smallest),
        max(a.largest, b.largest),
        max(a.reach, b.reach),
        a.group if a.group == b.group else None,
        (a, b),
    )


def build_tree(leaves: list[Node]) -> Node:
    """Build a balanced binary tree with leaves sorted by group and then by set size."""
    level = sorted(
        leaves, key=lambda node: (node.group is None, node.group, node.smallest)
    )
    while len(level) > 1:
        level = [
            *map(_merge_nodes, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def most_overlap(a: Node, b: Node) -> int:
    """Return an upper bound on the token overlap between any set under `a` and any set under `b`."""
    bitmap_bound = (a.bitmap & b.bitmap).bit_count() + min(a.hidden, b.hidden)
    return min(bitmap_bound, a.largest, b.largest, a.reach, b.reach)


def candidate_pairs(
    left: Node, right: Node, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield pairs of set ids whose Jaccard similarity may reach the threshold, skipping pairs in the same group.

    For a self-join (`left is right`), each pair is yielded once.
    """
    overlap_numerator = threshold.numerator
    overlap_denominator = threshold.numerator + threshold.denominator
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if a.group is not None and a.group == b.group:
            continue
        if (
            most_overlap(a, b) * overlap_denominator
            < (a.smallest + b.smallest) * overlap_numerator
        ):
            continue
        if a is b:
            stack += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif a.children or b.children:
            stack += [(x, y) for x in a.children or (a,) for y in b.children or (b,)]
        else:
            yield a.set_id, b.set_id
