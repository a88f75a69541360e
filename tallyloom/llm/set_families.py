"""Group highly similar sets into families and derive their similarity links from an anchor set.

Each member is delta-encoded against its family's anchor. Only anchors are intersected in full. For
a member x of anchor A and any set y, the overlap is derived from the anchor's overlap:

    |x & y| = |A & y| + |(x - A) & y| - |(A - x) & y|

This computation can often be skipped. Each delta has a cost, which bounds the similarity it can
remove, and each anchor pair has a slack, the margin by which its similarity exceeds the threshold.
Members whose combined cost fits within the slack are guaranteed to be linked. Members are therefore
bucketed by cost into rings, and two such rings are linked in bulk, in time independent of size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.evaluation import prevent_inlining
from tallyloom.llm.arrays import from_lists, offsets_to_row_indices
from tallyloom.llm.set_index import find_candidate_family_pairs, prefix_length
from tallyloom.llm.shingles import HASH_BITS
from tallyloom.operators.components import find_local_components
from tallyloom.storage import materialize_lookup_table, materialize

SETS_PER_PACK = 1024
TOKENS_PER_BLOCK = 2**18
COLUMNS_PER_PRODUCT = 2048


def family_key(threshold: Fraction) -> Column:
    """Build a key that near-duplicates are likely to share. It affects performance, not results.

    The key is the smallest of the set's `tokens` in the same frequency band as the last token of
    its index prefix. All members are indexed under that token, so a family never groups sets that
    the index would separate. A set with an empty index prefix forms a singleton family.
    """
    prefix_len = prefix_length(2 * threshold / (1 + threshold))
    band_start = shiftleft(
        shiftright(get("tokens", prefix_len - 1), HASH_BITS), HASH_BITS
    )
    band_tokens = F.filter(
        F.slice("tokens", 1, prefix_len), lambda token: token >= band_start
    )
    return when(prefix_len > 0, array_min(band_tokens)).otherwise(-1 - col("node"))


def _choose_anchors(sets: DataFrame) -> DataFrame:
    """Pick each family's anchor: the member with the most common and the fewest rare shingles."""
    common_count = size("tokens") - array_position("tokens", col("family"))
    anchor_score = struct(2 * common_count - col("size"), "node")
    num_packs = greatest(
        count("*") / SETS_PER_PACK, F.sum(size("tokens")) / TOKENS_PER_BLOCK
    )
    return sets.groupBy("family").agg(
        max_by("tokens", anchor_score).alias("anchor"), ceil(num_packs).alias("packs")
    )


def _delta_encode_members(
    sets: DataFrame, anchors: DataFrame, threshold: Fraction
) -> DataFrame:
    """Delta-encode members and assign a `ring` by cost: up to 1/4 or 1/2 of anchor slack, or more."""
    numerator, denominator = threshold.as_integer_ratio()
    num_removed = size("removed").cast("long")
    num_added = col("size") - size("anchor") + num_removed
    anchor_slack = (denominator - numerator) * size("anchor").cast("long")
    ring = sum((factor * col("cost") > anchor_slack).cast("int") for factor in (2, 4))
    return (
        sets.join(anchors, "family")
        .withColumn("added", array_except("tokens", "anchor"))
        .withColumn("removed", array_except("anchor", "tokens"))
        .withColumn("cost", denominator * num_removed + numerator * num_added)
        .withColumn("ring", ring)
        .withColumn("pack", pmod(xxhash64("node"), "packs"))
        .select(
            "family",
            "ring",
            "pack",
            "cost",
            "node",
            "size",
            "copies",
            "added",
            "removed",
        )
    )


def _build_ring_pairs(
    family_pairs: DataFrame, anchors: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair rings `a` and `b` within and across families, flagging pairs guaranteed to link."""
    numerator, denominator = threshold.as_integer_ratio()
    rings = (
        members.groupBy("family", "ring")
        .agg(
            F.max("cost").alias("cost"),
            F.sum("copies").alias("copies"),
            F.min("node").alias("hub"),
            count("*").alias("sets"),
        )
        .groupBy("family")
        .agg(collect_list(struct("*")).alias("rings"))
    )
    families = materialize(anchors.join(rings, "family").drop("packs"), "families")
    intersection = array_intersect("left_anchor", "right_anchor")
    overlap = col("overlap")
    union_size = size("left_anchor") + size("right_anchor") - overlap
    cross_family = (
        family_pairs.join(families.toDF("left", "left_anchor", "left_rings"), "left")
        .join(families.toDF("right", "right_anchor", "right_rings"), "right")
        .withColumn("overlap", prevent_inlining(size(intersection).cast("long")))
        .select(
            "left_rings",
            "right_rings",
            (denominator * overlap - numerator * union_size).alias("slack"),
        )
    )
    within_family = families.select(
        "rings", "rings", (denominator - numerator) * size("anchor").cast("long")
    )
    return (
        cross_family.union(within_family)
        .select("slack", "right_rings", explode("left_rings").alias("a"))
        .select("slack", "a", explode("right_rings").alias("b"))
        .where(
            "a.family != b.family OR a.ring > b.ring OR (a.ring = b.ring AND a.sets > 1)"
        )
        .select("a", "b", expr("a.cost + b.cost <= slack").alias("is_certain"))
    )


def _guaranteed_links(ring_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Link each member to all rows of the paired ring, excluding its own copies in a self-pair."""
    link_counts = (
        ring_pairs.select("a", "b")
        .union(ring_pairs.where("a.hub != b.hub").select("b", "a"))
        .toDF("own", "other")
        .groupBy("own.family", "own.ring", "own.hub")
        .agg(
            F.sum("other.copies").alias("rows"),
            count_if(col("own.hub") == col("other.hub")).alias("itself"),
        )
    )
    member_links = members.join(
        materialize_lookup_table(link_counts, "gains"), ["family", "ring"]
    ).select(
        "node",
        expr("rows - itself * copies").alias("links"),
        col("hub").alias("reaches"),
    )
    return member_links.union(ring_pairs.select("a.hub", lit(0), "b.hub"))


@dataclass(frozen=True)
class _MemberBlock:
    """Members of one ring, with deltas from the anchor stored as a sparse matrix of +1 and -1."""

    anchor: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    def change_within(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `tokens`, minus the anchor's overlap."""
        is_match = (
            tokens.take(np.searchsorted(tokens, self.tokens), mode="clip")
            == self.tokens
        )
        return np.bincount(self.rows, self.signs * is_match, len(self.nodes))

    def dense(self, tokens: np.ndarray) -> np.ndarray:
        """Return the delta matrix columns for the sorted `tokens` as a dense array."""
        columns = np.searchsorted(tokens, self.tokens)
        is_match = tokens.take(columns, mode="clip") == self.tokens
        matrix = np.zeros((len(self.nodes), len(tokens)), np.float32)
        matrix[self.rows[is_match], columns[is_match]] = self.signs[is_match]
        return matrix


def _read_member_blocks(column: pa.StructArray) -> Iterator[_MemberBlock]:
    anchors, anchor_offsets = from_lists(column.field("anchor"))
    members = column.field("members")
    offsets = members.offsets.to_numpy()
    fields = members.values
    nodes, sizes, copies, num_added = (
        fields.field(name).to_numpy() for name in ("node", "size", "copies", "added")
    )
    changes, change_offsets = from_lists(fields.field("changes"))
    rows = offsets_to_row_indices(change_offsets)
    signs = np.where(
        np.arange(len(changes)) - change_offsets[rows] < num_added[rows], 1, -1
    )
    for pack in range(len(column)):
        member_slice = slice(offsets[pack], offsets[pack + 1])
        change_slice = slice(
            change_offsets[member_slice.start], change_offsets[member_slice.stop]
        )
        anchor = anchors[anchor_offsets[pack] : anchor_offsets[pack + 1]]
        deltas = (
            rows[change_slice] - member_slice.start,
            changes[change_slice],
            signs[change_slice],
        )
        yield _MemberBlock(
            anchor,
            nodes[member_slice],
            sizes[member_slice],
            copies[member_slice],
            *deltas,
        )


def _overlaps(left: _MemberBlock, right: _MemberBlock) -> np.ndarray:
    """Compute pairwise member overlaps from the left anchor's overlaps and the deltas."""
    anchor_overlap = len(np.intersect1d(left.anchor, right.anchor, assume_unique=True))
    left_anchor_overlaps = anchor_overlap + right.change_within(left.anchor)
    overlaps = left_anchor_overlaps + left.change_within(right.anchor)[:, None]
    changed_in_both = np.intersect1d(left.tokens, right.tokens)
    for start in range(0, len(changed_in_both), COLUMNS_PER_PRODUCT):
        tokens = changed_in_both[start : start + COLUMNS_PER_PRODUCT]
        overlaps += left.dense(tokens) @ right.dense(tokens).T
    return overlaps


def _compare_member_blocks(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare member blocks, emitting a link count and one edge per linked set in each batch."""
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        nodes, counts, edges = [], [], []
        for left, right in zip(
            _read_member_blocks(batch["a"]),
            _read_member_blocks(batch["b"]),
            strict=True,
        ):
            scaled_min_overlap = numerator * (left.sizes[:, None] + right.sizes)
            is_linked = (numerator + denominator) * _overlaps(
                left, right
            ) >= scaled_min_overlap
            if left.nodes.min() == right.nodes.min():
                is_linked &= left.nodes[:, None] > right.nodes
            rows, columns = np.nonzero(is_linked)
            if not len(rows):
                continue
            nodes += [left.nodes, right.nodes]
            counts += [is_linked @ right.copies, left.copies @ is_linked]
            pairs = np.column_stack([left.nodes[rows], right.nodes[columns]])
            is_dense = len(pairs) > 4 * sum(is_linked.shape)
            edges.append(
                np.column_stack(find_local_components(pairs)) if is_dense else pairs
            )
        if edges:
            linked_nodes, roots = find_local_components(np.concatenate(edges))
            link_counts = (
                pd.Series(np.concatenate(counts)).groupby(np.concatenate(nodes)).sum()
            )
            yield pa.record_batch(
                {
                    "node": linked_nodes,
                    "links": link_counts[linked_nodes].to_numpy(),
                    "reaches": roots,
                }
            )


def _verify_candidate_links(
    ring_pairs: DataFrame, anchors: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    member = struct(
        "node",
        "size",
        "copies",
        size("added").alias("added"),
        concat("added", "removed").alias("changes"),
    )
    rings = ring_pairs.select(inline(array("a", "b"))).select("family", "ring", "hub")
    packs = (
        members.join(
            materialize_lookup_table(rings.distinct(), "open-rings"), ["family", "ring"]
        )
        .groupBy("family", "hub", "pack")
        .agg(collect_list(member).alias("members"))
        .join(anchors, "family")
        .select("hub", struct("pack", "anchor", "members").alias("contents"))
        .transform(materialize, "packs")
    )
    return (
        ring_pairs.select(col("a.hub").alias("left"), col("b.hub").alias("right"))
        .join(packs.toDF("left", "a"), "left")
        .join(packs.toDF("right", "b"), "right")
        .where("left != right OR a.pack >= b.pack")
        .select("a", "b")
        .mapInArrow(
            partial(_compare_member_blocks, threshold),
            "node long, links long, reaches long",
        )
    )


def summarise_set_links(
    sets: DataFrame, token_count: int, threshold: Fraction
) -> DataFrame:
    """Aggregate the similarity links between materialized sets without enumerating every pair.

    `sets` has a unique `node`, `size`, `tokens`, `family` and the number of `copies`. A node may
    have any number of output rows, whose `links` sum to the copies of the other sets similar to it.
    The edges from `node` to `reaches` have the same connected components as the full link graph.
    """
    anchors = materialize(_choose_anchors(sets), "anchors")
    members = materialize(_delta_encode_members(sets, anchors, threshold), "members")
    family_pairs = find_candidate_family_pairs(sets, token_count, threshold)
    ring_pairs = materialize(
        _build_ring_pairs(family_pairs, anchors, members, threshold), "ring-pairs"
    )
    guaranteed = _guaranteed_links(ring_pairs.where("is_certain"), members)
    verified = _verify_candidate_links(
        ring_pairs.where("NOT is_certain"), anchors, members, threshold
    )
    return guaranteed.union(verified)
