"""Table definitions and on-demand resolution of their dependencies."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import spark_threads
from tillbook.sources.scratch import new_scratch_path, write_table


@dataclass(frozen=True)
class TableDefinition:
    """A table's build function, dependencies and materialization settings.

    Attributes:
        build: called with the ``inputs`` tables, in that order.
        rereads: the inputs that ``build`` scans more than once.
        is_cheap: recomputing the table costs less than materializing it.
        is_summary: the result is small enough to always materialize, which lets its job start early.
        writes_itself: ``build`` writes the table and returns the stored result.
        partition_by: the partition columns used when the table is materialized.
        is_plain: write without dictionary encoding, which is slow for very large tables.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    rereads: tuple[str, ...] = ()
    is_cheap: bool = False
    is_summary: bool = False
    writes_itself: bool = False
    partition_by: tuple[str, ...] = ()
    is_plain: bool = False

    def is_worth_storing(self, read_count: int) -> bool:
        return self.is_summary or (
            read_count > 1 and not self.is_cheap and not self.writes_itself
        )


class TableResolver:
    """Resolves tables by name, building only the required tables and each only once.

    Spark recomputes a DataFrame for each of its consumers, so a table with several consumers in a
    request is materialized in the scratch directory. All others stay lazy so that Catalyst can prune
    them. ``stored`` holds existing tables, which take precedence over their definitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        definitions: Mapping[str, TableDefinition],
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._recipes = definitions
        self._stored = dict(stored or {})

    def table(self, name: str, reread: bool = False) -> DataFrame:
        """Resolve one table. Set ``reread`` if the caller will scan it more than once."""
        return self.named([name], reread)[name]

    def named(self, names: Iterable[str], reread: bool = False) -> dict[str, DataFrame]:
        """Like :meth:`tables`, but keyed by name."""
        names = list(names)
        return dict(zip(names, self.tables(*names, reread=names if reread else ())))

    def tables(
        self,
        *names: str,
        reread: Sequence[str] = (),
        store: Mapping[str, str] | None = None,
    ) -> list[DataFrame]:
        """Resolve several tables, sharing common inputs and building independent tables in parallel.

        ``reread`` lists the tables the caller will scan more than once. Tables that ``store`` maps to a
        path, including intermediate ones, are written there regardless of their read count.
        """
        store = store or {}
        read_counts = self._count_reads([*names, *reread], store)
        futures: dict[str, Future[DataFrame]] = {}

        def await_table(name: str) -> DataFrame:
            return futures[name].result() if name in futures else self._stored[name]

        def build_table(name: str) -> DataFrame:
            definition = self._recipes[name]
            df = definition.build(*map(await_table, definition.inputs))
            if name in store or definition.is_worth_storing(read_counts[name]):
                path = store.get(name) or new_scratch_path(self.spark)
                df = self._stored[name] = write_table(
                    df, path, definition.partition_by, definition.is_plain
                )
            return df

        with spark_threads(self.spark, len(read_counts)) as submit:
            for name in read_counts:
                futures[name] = submit(build_table, name)
        return [await_table(name) for name in names]

    def _count_reads(
        self, names: Sequence[str], store: Mapping[str, str]
    ) -> Counter[str]:
        """Count the expected scans of each unmaterialized table. Keys are in topological order, inputs first."""
        read_counts: Counter[str] = Counter()

        def visit(name: str) -> None:
            if name in self._stored:
                return
            definition = self._recipes[name]
            if name not in read_counts or (definition.is_cheap and name not in store):
                for dependency in (*definition.inputs, *definition.rereads):
                    visit(dependency)
            read_counts[name] += 1

        for name in names:
            visit(name)
        return read_counts
