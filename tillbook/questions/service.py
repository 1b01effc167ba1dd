"""Run validated SQL statements against the gold tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from tillbook.operators.frames import create_literal_df
from tillbook.questions.guard import (
    DEFAULT_ROW_LIMIT,
    LARGEST_ROW_LIMIT,
    validate_sql_requests,
)
from tillbook.questions.results import to_json_rows, limit_result
from tillbook.session import configure_session, get_shuffle_partitions, time_limit
from tillbook.sources.scratch import materialize

_NAMESPACE = "gold"
_SESSION_SETTINGS = {
    "spark.sql.globalTempDatabase": _NAMESPACE,
    "spark.sql.catalogImplementation": "in-memory",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
# Plan nodes that let even a read-only query execute code: Java reflection and TRANSFORM ... USING scripts.
_CODE_EXECUTION_NODES = (
    ".CallMethodViaReflection",
    ".TryReflect",
    ".ScriptTransformation",
)


class RefusedStatement(ValueError):
    """Raised when a statement or its row limit is not allowed."""


# Errors raised when a statement is rejected, fails analysis, or fails at runtime.
STATEMENT_ERRORS = (RefusedStatement, PySparkException, Py4JJavaError)


class PlannedQuery(NamedTuple):
    """A statement's full, lazily evaluated result and the gold tables it references."""

    rows: DataFrame
    tables_used: list[str]


class GoldService:
    """Runs SQL statements against the given tables, exposed as ``gold.<table>``.

    Statements run unmodified in an isolated session whose catalog contains only the gold tables
    and which cannot read files by path. If ``statement_seconds`` is set, any statement that
    exceeds that timeout is cancelled.
    """

    def __init__(
        self,
        spark: SparkSession,
        gold_tables: Mapping[str, DataFrame],
        statement_seconds: float | None = None,
    ):
        self.spark = spark
        self.statement_seconds = statement_seconds
        self.gold = dict(gold_tables)
        self._session = _create_isolated_session(spark)
        for name, df in gold_tables.items():
            plan = df._jdf.queryExecution().analyzed()
            _get_classic_jvm_package(spark).Dataset.ofRows(
                self._session._jsparkSession, plan
            ).createGlobalTempView(name)

    def answer(self, statement: str, row_limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
        """Return up to ``row_limit`` numbered, JSON-safe result rows, or raise :class:`RefusedStatement`."""
        if not 1 <= row_limit <= LARGEST_ROW_LIMIT:
            raise RefusedStatement(
                f"The row limit must be from 1 to {LARGEST_ROW_LIMIT}, not {row_limit}"
            )
        return self.in_time(
            limit_result(self.query(self.check([statement])[0]), row_limit)
        )

    def check(self, statements: Sequence[str]) -> list[Row]:
        """Return the guard's ``verdict`` and ``safe_sql`` for a small batch of statements, in input order."""
        requests_df = create_literal_df(
            self.spark,
            [{"sql_text": statement} for statement in statements],
            "sql_text STRING, max_rows INT",
        )
        return validate_sql_requests(requests_df).collect()

    def time_limit(self) -> AbstractContextManager:
        """Return a context manager that enforces the per-statement timeout, if one is set."""
        return (
            nullcontext()
            if self.statement_seconds is None
            else time_limit(self.spark, self.statement_seconds)
        )

    def in_time(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` under the statement timeout, or return it unevaluated if no timeout is set."""
        if self.statement_seconds is None:
            return df
        with self.time_limit():
            return materialize(df.toDF(*map(str, range(len(df.columns))))).toDF(
                *df.columns
            )

    def fetch(self, guard_result: Row, row_limit: int) -> list[str]:
        """Execute a validated statement and collect up to ``row_limit`` rows as JSON strings."""
        with self.time_limit():
            return [
                row.answer_row
                for row in to_json_rows(
                    self.query(guard_result).limit(row_limit)
                ).collect()
            ]

    def query(self, guard_result: Row) -> DataFrame:
        """Return a statement's full, lazily evaluated result, or raise if the guard rejected it."""
        if guard_result.verdict != "ALLOWED":
            raise RefusedStatement(
                f"The read-only guard refused the statement: {guard_result.verdict}"
            )
        return self.plan(guard_result.safe_sql).rows

    def plan(self, safe_sql: str) -> PlannedQuery:
        """Analyze a statement allowed by the guard, and reject it if its plan would execute code."""
        self._session._jsparkSession.sessionState().sqlParser().parseQuery(safe_sql)
        result_df = self._session.sql(safe_sql)
        plan_nodes = []
        json.loads(
            result_df._jdf.queryExecution().analyzed().toJSON(),
            object_hook=plan_nodes.append,
        )
        if any(
            str(node.get("class")).endswith(_CODE_EXECUTION_NODES)
            for node in plan_nodes
        ):
            raise RefusedStatement("Statements may not call Java methods or scripts")
        views = {node["name"].lower() for node in plan_nodes if _is_gold_view(node)}
        return PlannedQuery(
            result_df, [f"{_NAMESPACE}.{name}" for name in sorted(views)]
        )


def _is_gold_view(node: Mapping) -> bool:
    return (
        str(node.get("product-class")).endswith(".AliasIdentifier")
        and node["qualifier"] == f"[{_NAMESPACE}]"
    )


def _get_classic_jvm_package(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.classic


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster that, unlike ``newSession()``, shares no catalog or global views."""
    sc = spark.sparkContext
    settings = {
        **_SESSION_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        settings["spark.checkpoint.dir"] = checkpoint_dir
    jvm_session = _get_classic_jvm_package(spark).SparkSession(sc._jsc.sc(), settings)
    # Remove the duplicate listener; the application already records its SQL executions.
    sc._jsc.sc().removeSparkListener(
        jvm_session.sharedState().statusStore().listener().get()
    )
    return configure_session(SparkSession(sc, jvm_session))
