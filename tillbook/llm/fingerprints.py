"""Order MinHash signatures, which distinguish texts containing the same words in a different order.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence number. Each signature slot selects the smallest few k-mers under its own
permutation, restores their text order and hashes the resulting tuple.

The permutations are rotations of a single hash ring, with a different starting point for each slot.
Each is a uniformly random ordering, but a text needs only two sorts instead of one per slot.
Everything is computed per row with built-in Spark functions, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    transform,
    zip_with,
)

from tillbook.llm.ranges import bisect_right_sql
from tillbook.llm.words import WORD_PATTERN

# Entries pack a k-mer's hash (high 32 bits) and position (low 32 bits) so they sort as plain integers.
_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters. Signatures are comparable only if computed with the same parameters.

    Attributes:
        k: the number of tokens per k-mer.
        tuple_size: the number of k-mers per slot; larger values make the signature more sensitive to order.
        token_pattern: the regex that matches a token. Use ``(?s).`` for character k-mers.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0
    token_pattern: str = WORD_PATTERN

    def sign(
        self, df: DataFrame, text_col: str = "text", output_col: str = "signature"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the signature of ``text_col``, an array of ``slots`` integers.

        A text with fewer than ``k`` tokens is a single k-mer. Null texts and texts without tokens share a signature.
        """
        tokens, kmers, grouped, ring = (
            f"_{output_col}_{name}" for name in ("tokens", "kmers", "grouped", "ring")
        )
        kmer_args = ", ".join(
            [
                "token",
                *(f"get({tokens}, place + {offset})" for offset in range(1, self.k)),
            ]
        )
        start_tokens = f"slice({tokens}, 1, greatest(size({tokens}) - {self.k - 1}, 1))"

        # Equal k-mers are adjacent after sorting, so only duplicates need a binary search for the first occurrence.
        is_duplicate = f"shiftright(get({grouped}, rank - 1) ^ entry, 32) = 0"
        occurrence = f"IF({is_duplicate}, rank - {bisect_right_sql(grouped, f'entry & ~{_POSITION_MASK}')}, 0)"
        rehashed = f"shiftleft(xxhash64({self.seed}, shiftright(entry, 32), {occurrence}), 32) | entry & {_POSITION_MASK}"

        ring_points = ", ".join(
            f"{(2 * slot + 1 - self.slots) * 2**63 // self.slots}L"
            for slot in range(self.slots)
        )
        start_indices = f"transform(array({ring_points}), point -> {bisect_right_sql(ring, 'point')})"
        positions = (
            f"{ring}[(head + {offset}) % size({ring})] & {_POSITION_MASK}"
            for offset in range(self.tuple_size)
        )
        ordered_kmers = f"transform(sort_array(array({', '.join(positions)})), place -> element_at({kmers}, int(place)))"

        column_exprs = {
            kmers: f"transform({start_tokens}, (token, place) -> xxhash64({kmer_args}))",
            grouped: f"sort_array(transform({kmers}, (kmer, place) -> shiftleft(kmer, 32) | (place + 1)))",
            ring: f"sort_array(transform({grouped}, (entry, rank) -> {rehashed}))",
            output_col: f"transform({start_indices}, head -> IF(size({ring}) = 0, 0, hash({ordered_kmers})))",
        }
        df = df.withColumn(
            tokens,
            regexp_extract_all(coalesce(text_col, lit("")), lit(self.token_pattern), 0),
        )
        for name, expression in column_exprs.items():
            df = df.withColumn(name, expr(expression))
        return df.drop(tokens, kmers, grouped, ring)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two signatures: 1 for identical texts, decreasing with edits."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a lower-case hex string with eight digits per slot."""
    digits = transform(
        signature,
        lambda slot: lpad(
            F.hex(slot.cast("bigint").bitwiseAND(_POSITION_MASK)), 8, "0"
        ),
    )
    return lower(array_join(digits, ""))
