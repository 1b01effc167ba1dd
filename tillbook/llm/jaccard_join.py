"""An exact Jaccard similarity self-join of documents on their word shingles.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With shingles sorted by ascending frequency, similar sets must overlap in their short prefixes, so
only *postings*, one per prefix shingle and set, are joined. The length and positional filters are
join conditions. Each remaining candidate pair is joined to its two sets once, to apply the suffix
filter and compute the exact overlap. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.repeats import deduplicate_by_key
from tillbook.llm.shingle_sets import build_frequency_ordered_sets
from tillbook.llm.tasks import stored
from tillbook.operators.components import find_connected_components
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_key

# Join all unresolved postings in one final pass once they average at most this many join matches each.
PARTNERS_PER_POSTING = 64
SUFFIX_FILTER_DEPTH = 2
LINKS_PER_TASK = 1_000_000


class JaccardJoin:
    """Find documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are compared after ASCII lower-casing. A text with fewer than ``width`` words has one shingle;
    a null text or one without words has none and matches nothing. Rows with a null ``doc_id`` are
    skipped. Rows that share a ``doc_id`` are treated as one document, using their maximum ``text``.
    Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        block_bytes: int | None = None,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        # Two sets meet the threshold when their overlap is at least this fraction of the sum of their sizes.
        self._overlap_share = exact_threshold / (1 + exact_threshold)
        self._threshold = exact_threshold
        self._documents = stored(
            build_frequency_ordered_sets(docs, exact_threshold, width, block_bytes)
        )
        self._sets = stored(
            first_per_key(self._documents.filter("n_shared > 0"), ["digest"], "doc_id")
        )

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``representative``, the smallest id with the same set."""
        representatives = project(self._sets, "digest", representative="doc_id")
        doc_sizes = self._documents.select("doc_id", "n_shingles", "digest")
        joined = lookup_join(
            doc_sizes, representatives, ["digest"], spread_nulls_by="doc_id"
        )
        return project(
            joined,
            "doc_id",
            "n_shingles",
            representative="coalesce(representative, doc_id)",
        )

    def links(self) -> DataFrame:
        """Return every similar pair of representatives, ``one`` < ``other``, with its ``similarity``.

        A cluster of n distinct near-duplicates has about n * n / 2 pairs; :meth:`components` avoids enumerating them.
        """
        postings = project(self._postings(), "*", component="doc_id")
        return self._verified(self._candidates(postings, postings)).filter(
            "similarity IS NOT NULL"
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component."""
        roots = self._roots().withColumnRenamed("node", "representative")
        joined = lookup_join(self.members(), roots, ["representative"])
        return project(
            joined,
            "doc_id",
            "n_shingles",
            component_id="coalesce(root, representative)",
        )

    def _roots(self) -> DataFrame:
        """Find the connected components of the representatives, skipping pairs already known to be connected.

        Each posting is first joined to a single anchor for its shingle: the set with the most slack in
        the positional filter. This connects a cluster of near-duplicates with about one pair per member.
        Postings outside their shingle's largest component are then joined to all others, so no edge
        between components is missed. More anchor rounds run before that final join as long as its
        estimated cost is high and keeps halving.
        """
        postings = project(self._postings(), "*", component="doc_id")
        anchors = first_per_key(
            postings, ["shingle"], f"{self._spare('rest', 'size')} DESC, doc_id"
        )
        checked_pairs = stored(self._verified(self._candidates(anchors, postings)))
        roots = _find_components(
            checked_pairs.filter("similarity IS NOT NULL").select("one", "other")
        )
        previous_cost = math.inf
        for iteration in count():
            unresolved = stored(self._contested(roots))
            posting_count, cost = summarize(
                unresolved, size="count(*)", work="sum(double(outsiders))"
            ).first()
            if not posting_count:
                break
            is_last = (
                cost <= PARTNERS_PER_POSTING * posting_count or cost > previous_cost / 2
            )
            probes = unresolved.filter("component <> leader")
            if not is_last:
                probes = first_per_key(
                    probes, ["shingle"], f"xxhash64(doc_id, {iteration})"
                )
            unchecked = lookup_join(
                self._candidates(probes, unresolved),
                checked_pairs,
                ["one", "other"],
                "left_anti",
            )
            newly_checked = stored(self._verified(unchecked))
            edges = newly_checked.filter("similarity IS NOT NULL").select(
                "one", "other"
            )
            if not edges.isEmpty():
                roots = _find_components(edges.union(roots))
            if is_last:
                break
            checked_pairs = checked_pairs.union(newly_checked)
            previous_cost = cost
        return roots

    def _postings(self) -> DataFrame:
        """Return one row per prefix ``shingle`` of each set. ``rest`` counts that shingle and those after it."""
        exploded = self._sets.selectExpr(
            "doc_id", "n_shingles", "n_shared", "posexplode(prefix) AS (place, shingle)"
        )
        return project(
            exploded, "shingle", "doc_id", size="n_shingles", rest="n_shared - place"
        )

    def _contested(self, roots: DataFrame) -> DataFrame:
        """Return the postings that could still connect two components.

        ``leader`` is the shingle's largest component, and ``outsiders`` counts the shingle's postings in
        other components. A posting is pruned if it would fail the positional filter even against the
        best size and position for its shingle, as happens with texts that share only boilerplate.
        """
        joined = lookup_join(
            self._postings(), roots.withColumnRenamed("node", "doc_id"), ["doc_id"]
        )
        postings = project(
            joined,
            "shingle",
            "doc_id",
            "size",
            "rest",
            component="coalesce(root, doc_id)",
        )
        by_component = summarize(
            postings,
            "shingle",
            "component",
            members="count(*)",
            size="min(size)",
            rest="max(rest)",
        )
        by_shingle = summarize(
            by_component,
            "shingle",
            leader="max_by(component, members)",
            outsiders="sum(members) - max(members)",
            least_size="min(size)",
            most_rest="max(rest)",
        )
        unresolved = lookup_join(
            postings, by_shingle.filter("outsiders > 0"), ["shingle"], "inner"
        )
        return unresolved.filter(
            f"{self._spare('least(rest, most_rest)', 'size + least_size')} >= 0"
        )

    def _spare(self, overlap: str, sizes: str) -> str:
        """Return SQL for the integer slack, negative if ``overlap`` is too small for sets totalling ``sizes``."""
        return f"{self._overlap_share.denominator} * {overlap} - {self._overlap_share.numerator} * ({sizes})"

    def _candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return the distinct cross-component pairs that pass the filters, each with its earliest match."""
        aliased = project(
            probes,
            "shingle",
            **{f"its_{name}": name for name in ("doc_id", "size", "rest", "component")},
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        matches = (
            lookup_join(postings, aliased, ["shingle"], "inner")
            .filter("component <> its_component")
            .filter(
                f"{denominator} * least(size, its_size) >= {numerator} * greatest(size, its_size)"
            )
            .filter(f"{self._spare('least(rest, its_rest)', 'size + its_size')} >= 0")
        )
        pairs = project(
            matches,
            one="least(doc_id, its_doc_id)",
            other="greatest(doc_id, its_doc_id)",
            sizes="size + its_size",
            one_rest="IF(doc_id < its_doc_id, rest, its_rest)",
            other_rest="IF(doc_id < its_doc_id, its_rest, rest)",
        )
        return summarize(
            pairs,
            "one",
            "other",
            "sizes",
            one_rest="max(one_rest)",
            other_rest="max(other_rest)",
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return each candidate pair with its exact ``similarity``, which is null if below the threshold."""
        min_overlap_ratio = self._overlap_share
        for side in ("one", "other"):
            pairs = lookup_join(
                pairs,
                project(self._sets, **{side: "doc_id", f"{side}_set": "shared"}),
                [side],
            )

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = pa.array(
                    [
                        _verify_similarity(pair, min_overlap_ratio)
                        for pair in batch.to_pylist()
                    ],
                    pa.float64(),
                )
                yield batch.select(["one", "other"]).append_column("similarity", scores)

        return pairs.mapInArrow(
            verify_batches, "one BIGINT, other BIGINT, similarity DOUBLE"
        )


def deduplicate_by_jaccard(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` component, preserving all columns."""
    components = JaccardJoin(docs, threshold, width).components()
    duplicate_ids = stored(components.filter("doc_id <> component_id").select("doc_id"))
    row_structs = project(
        docs.filter("doc_id IS NOT NULL"), "doc_id", whole="struct(*)"
    )
    unique_docs = deduplicate_by_key(
        row_structs, ["doc_id"], "whole.text DESC, hash(string(whole))"
    )
    return unique_docs.join(duplicate_ids, "doc_id", "left_anti").select("whole.*")


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the root of every node in ``edges``. Compressing paths per partition first saves most iterations."""
    partitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return find_connected_components(
        partitioned.mapInArrow(_compress_paths, "one BIGINT, other BIGINT"),
        "one",
        "other",
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges so each node points directly to the smallest node in its local component."""
    pairs = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *pairs]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"one": nodes, "other": nodes[roots]})


def overlap_upper_bound(
    one: np.ndarray, other: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets by splitting both at a few pivots."""
    if depth == 0 or len(one) == 0 or len(other) == 0:
        return min(len(one), len(other))
    mid = len(one) // 2
    split_index = int(other.searchsorted(one[mid]))
    pivot_match = int(split_index < len(other) and other[split_index] == one[mid])
    left_bound = overlap_upper_bound(one[:mid], other[:split_index], depth - 1)
    return (
        left_bound
        + pivot_match
        + overlap_upper_bound(
            one[mid + 1 :], other[split_index + pivot_match :], depth - 1
        )
    )


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))


def _verify_similarity(pair: dict, min_overlap_ratio: Fraction) -> float | None:
    one, other = (
        np.frombuffer(pair[name], np.uint64) for name in ("one_set", "other_set")
    )
    suffixes = one[-pair["one_rest"] :], other[-pair["other_rest"] :]
    min_overlap = math.ceil(min_overlap_ratio * pair["sizes"])
    overlap = _intersection_size(one[: -pair["one_rest"]], other[: -pair["other_rest"]])
    if overlap + overlap_upper_bound(*suffixes) < min_overlap:
        return None
    overlap += _intersection_size(*suffixes)
    return overlap / (pair["sizes"] - overlap) if overlap >= min_overlap else None
