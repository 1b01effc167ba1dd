"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated and split into blocks. The mix has a fixed number of
one-block slots (the ``seat`` column), and each slot goes to the source with the highest quotient
``target / (2 * slots_allocated + 1)``. Any range of consecutive slots is then nearly proportional, so
the slots are split into shards, giving every source an integer quota per shard. Finally, a seeded
shuffle determines which of a source's blocks fill its slots.

Only built-in Spark functions are used, on rows without text, and no source is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, inline, lit, regexp_count

from tillbook.llm.repeats import add_row_ids
from tillbook.llm.words import WORD_PATTERN
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import add_running_aggregates_in_blocks
from tillbook.sources.scratch import materialize

BLOCK_WORDS = 4096
SHARD_BLOCKS = 4096
# Rounding error is about one block per source, so the block size is reduced until the average source gets this many.
FEWEST_BLOCKS_PER_SOURCE = 1024

# Non-null join key that preserves the sort order of the sources, with nulls last.
_SOURCE_KEY = "IF(source IS NULL, '1', concat('0', source))"
_DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'row_hash', xxhash64(source, text))"


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`."""

    block_words: int
    _documents: DataFrame
    _sources: DataFrame
    _seats: DataFrame
    _draws: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated per ``shard`` and ``source``."""
        block_counts = summarize(self._seats, "shard", "key", blocks="count(*)")
        return lookup_join(
            block_counts, self._sources.select("key", "source"), ["key"]
        ).select("shard", "source", "blocks")

    def pieces(self) -> DataFrame:
        """Return the document spans in each ``shard`` and ``seat``, with offset ``first_word`` and length ``words``.

        ``epoch`` is the number of times the span has already been sampled.
        """
        return self._pieces().select(
            "shard", "seat", "document.doc_id", "epoch", "first_word", "words"
        )

    def taken(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and number of words ``taken``."""
        join_keys = ["key", "end", "size"]
        with_counts = lookup_join(
            self._documents,
            summarize(self._pieces(), *join_keys, taken="sum(words)"),
            join_keys,
        )
        joined = lookup_join(
            with_counts, self._sources.select("key", "source_size", "target"), ["key"]
        )
        return project(
            joined,
            "document.doc_id",
            "size",
            "source_size",
            "target",
            taken="coalesce(taken, 0)",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Round the mix to whole rows of its input ``docs``, emitting a row each time its middle word is sampled."""
        midpoint_pieces = self._pieces().filter(
            "size DIV 2 BETWEEN first_word AND first_word + words - 1"
        )
        row_counts = summarize(self._documents, "document", rows="count(*)")
        usage_counts = lookup_join(
            summarize(midpoint_pieces, "document", uses="count(*)"),
            row_counts,
            ["document"],
        )
        # Duplicate rows have the same key, so the usage count is split evenly among them.
        copy_counts = materialize(
            project(usage_counts, "document", copies="int(round(uses / rows))")
        )
        joined = lookup_join(
            project(docs, document=_DOCUMENT_KEY, whole="struct(*)"),
            copy_counts,
            ["document"],
            "inner",
        )
        return joined.select(inline(array_repeat("whole", "copies")))

    def _pieces(self) -> DataFrame:
        block_size = self.block_words
        blocks_expr = f"explode(sequence((end - size) DIV {block_size}, (end - 1) DIV {block_size}))"
        document_blocks = project(
            self._documents.filter("size > 0"), "*", block=blocks_expr
        )
        assigned_blocks = lookup_join(
            self._seats, self._draws, ["key", "turn"], "inner"
        )
        start_expr = f"greatest(end - size, block * {block_size})"
        return project(
            lookup_join(document_blocks, assigned_blocks, ["key", "block"], "inner"),
            "*",
            first_word=f"{start_expr} - (end - size)",
            words=f"least(end, (block + 1) * {block_size}) - {start_expr}",
        )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``weight_cycle``, in code point order with nulls last."""
    sources = project(
        docs.select("source").distinct(), "source", key=_SOURCE_KEY, one="1L"
    )
    numbered = add_running_aggregates_in_blocks(
        sources, [], ["key"], number=("sum", "one")
    )
    weight_literals = ", ".join(f"{float(weight)}D" for weight in weight_cycle)
    return project(
        numbered,
        "source",
        weight=f"array({weight_literals})[int((number - 1) % {len(weight_cycle)})]",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    most_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the total word count of ``docs`` across their sources.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are excluded. Each
    target is capped at ``most_epochs`` times the source size, and the excess is redistributed by weight.
    No block is repeated until every block of its source has been sampled.

    A null source is treated as a regular source, and null text has zero words. Every row is a document,
    regardless of ``doc_id``. Other columns are ignored. The mix is deterministic given the rows and ``seed``.
    """
    with_counts = docs.withColumn(
        "size", coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    )
    doc_sizes = add_row_ids(
        project(with_counts, "source", "size", key=_SOURCE_KEY, document=_DOCUMENT_KEY)
    )
    with_offsets = add_running_aggregates_in_blocks(
        doc_sizes.drop("source"), ["key"], ["document", "serial"], end=("sum", "size")
    )
    documents = materialize(with_offsets.drop("serial"))
    sources = materialize(_compute_targets(doc_sizes, weights, budget, most_epochs))

    mean_target = (
        summarize(sources.filter("target > 0"), mean="avg(target)").first().mean or 0
    )
    block_size = min(
        max(round(mean_target) // FEWEST_BLOCKS_PER_SOURCE, 1), block_words
    )
    # Express each target in the source's own blocks (``votes``), since its last block may be partial.
    num_blocks_expr = f"(source_size + {block_size - 1}) DIV {block_size}"
    block_targets = project(
        sources.filter("target > 0"),
        "key",
        length=num_blocks_expr,
        votes=f"target / source_size * ({num_blocks_expr})",
    )
    total_slots = round(
        summarize(block_targets, votes="sum(CAST(votes AS DECIMAL(28, 6)))")
        .first()
        .votes
        or 0
    )

    first_block = f"(end - size + {block_size - 1}) DIV {block_size}"
    last_block = f"(end - 1) DIV {block_size}"
    block_start_docs = documents.filter(f"size > 0 AND {first_block} <= {last_block}")
    blocks = project(
        block_start_docs, "key", block=f"explode(sequence({first_block}, {last_block}))"
    )
    candidates = project(
        blocks, "*", one="1L", epoch=f"explode(sequence(0, {most_epochs - 1}))"
    )
    slots = _allocate_blocks(
        lookup_join(candidates, block_targets, ["key"], "inner"),
        total_slots,
        shard_blocks,
    )
    return Mix(block_size, documents, sources, slots, _sample_blocks(candidates, seed))


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, most_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, weight * level)`` for a common level.

    Sources reach their caps in order of ``cap / weight``. Assuming that only the preceding sources are capped
    gives a lower bound on the level, which is exact for the first uncapped source, so the maximum is used.
    """
    source_weights = summarize(
        project(weights, "weight", key=_SOURCE_KEY),
        "key",
        weight="max(CAST(weight AS DECIMAL(28, 12)))",
    )
    joined = lookup_join(
        summarize(doc_sizes, "key", "source", source_size="sum(size)"),
        source_weights.filter("weight > 0"),
        ["key"],
    )
    sources = materialize(project(joined, "*", cap=f"{most_epochs} * source_size"))
    total_words, total_weight = summarize(
        sources, words="sum(source_size)", weight="sum(weight)"
    ).first()

    level = 0.0
    if total_weight:
        weighted = project(
            sources.filter("weight IS NOT NULL"), "*", room="double(cap) / weight"
        )
        running_totals = add_running_aggregates_in_blocks(
            weighted,
            [],
            ["room", "key"],
            caps=("sum", "cap"),
            weights=("sum", "weight"),
        )
        level_expr = f"({float(budget * total_words)}D - (caps - cap)) / ({total_weight:f}BD - weights + weight)"
        level = summarize(running_totals, level=f"max({level_expr})").first().level
    return project(
        sources,
        "key",
        "source",
        "source_size",
        target=f"least(cap, {level}D * coalesce(weight, 0))",
    )


def _allocate_blocks(
    candidates: DataFrame, total_slots: int, shard_blocks: int
) -> DataFrame:
    """Assign a ``seat`` and ``shard`` per source and ``turn`` by ranking one quotient per candidate block."""
    numbered = project(candidates, "key", "votes", "one", turn="epoch * length + block")
    quotients = project(
        numbered, "key", "turn", "one", falling_quotient="-votes / (2 * turn + 1)"
    )
    allocated = add_running_aggregates_in_blocks(
        quotients, [], ["falling_quotient", "key"], place=("sum", "one")
    ).filter(f"place <= {total_slots}")
    return project(
        allocated,
        "key",
        "turn",
        seat="place - 1",
        shard=f"(place - 1) DIV {shard_blocks}",
    )


def _sample_blocks(candidates: DataFrame, seed: int) -> DataFrame:
    """Select a ``block`` per source and ``turn``, shuffling the blocks independently within each epoch."""
    hashed = project(candidates, "*", ticket=f"xxhash64({seed}, key, epoch, block)")
    ranked = add_running_aggregates_in_blocks(
        hashed, ["key"], ["epoch", "ticket", "block"], place=("sum", "one")
    )
    return project(ranked, "key", "epoch", "block", turn="place - 1")
