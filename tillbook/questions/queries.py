"""Question-answering queries over the gold tables in a data directory.

``seconds`` is a per-statement timeout; by default there is none.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.parsing import quoted
from tillbook.gold.schema import GOLD_TABLES
from tillbook.operators.frames import create_literal_df, union_all
from tillbook.questions.answering import (
    answer_requests,
    run_suite,
    get_suite_answers,
    with_saved_statements,
)
from tillbook.questions.catalog import BUSIEST_DAYS_SQL, proposed_statement
from tillbook.questions.guard import DEFAULT_ROW_LIMIT, validate_sql_requests
from tillbook.questions.results import profile_columns
from tillbook.questions.service import GoldService, RefusedStatement
from tillbook.sources.inputs import read_input
from tillbook.warehouse import open_tables


def open_service(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = GOLD_TABLES,
    seconds: float | None = None,
) -> GoldService:
    """Create a service over the named gold tables, conformed to their published schemas."""
    gold_tables = open_tables(spark, data_dir).named(names, reread=True)
    conformed_tables = {
        name: df if "run_id" in df.columns else GOLD_TABLES[name].conform(df)
        for name, df in gold_tables.items()
    }
    return GoldService(spark, conformed_tables, seconds)


def sql_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read-only guard's verdict for each statement in the question log, without executing any."""
    return validate_sql_requests(read_input(spark, data_dir, "question_log")).select(
        "request_id", "verdict", "safe_sql", "row_limit"
    )


def bounded_answer(
    spark: SparkSession,
    data_dir: str,
    statement: str = BUSIEST_DAYS_SQL,
    row_limit: int = 10,
    seconds: float | None = None,
) -> DataFrame:
    """Validate a statement (by default the busiest-days query) and return up to ``row_limit`` JSON-safe rows."""
    referenced_tables = [name for name in GOLD_TABLES if name in statement.lower()]
    return open_service(spark, data_dir, referenced_tables, seconds).answer(
        statement, row_limit
    )


def ask(
    spark: SparkSession,
    data_dir: str,
    question: str,
    row_limit: int = DEFAULT_ROW_LIMIT,
    seconds: float | None = None,
) -> DataFrame:
    """Answer a predefined question, or one that names a measure and a dimension of a gold table."""
    question_df = create_literal_df(spark, [{"question": question}], "question STRING")
    (statement,) = question_df.selectExpr(proposed_statement("question")).first()
    if statement is None:
        raise RefusedStatement(f"No statement is known for the question {question!r}")
    return bounded_answer(spark, data_dir, statement, row_limit, seconds)


def question_suite_report(
    spark: SparkSession, data_dir: str, seconds: float | None = None
) -> DataFrame:
    """Run the 25 predefined questions against gold and report the status and row count of each."""
    return run_suite(open_service(spark, data_dir, seconds=seconds))


def question_suite_answers(
    spark: SparkSession, data_dir: str, seconds: float | None = None
) -> DataFrame:
    """Return the full results of the 25 predefined questions as JSON rows for dashboards to load."""
    return get_suite_answers(open_service(spark, data_dir, seconds=seconds))


def free_text_question_answering(
    spark: SparkSession, data_dir: str, seconds: float | None = None
) -> DataFrame:
    """Answer each request in the question log from gold, or report why it was rejected or failed."""
    return answer_requests(
        read_input(spark, data_dir, "question_log"),
        open_service(spark, data_dir, seconds=seconds),
    )


def assistant_log_answers(
    spark: SparkSession, data_dir: str, seconds: float | None = None
) -> DataFrame:
    """Answer the assistant log's requests using saved and repaired statements, and report each metric's definition."""
    requests_df, saved_questions_df = (
        read_input(spark, data_dir, table)
        for table in ("assistant_log", "saved_questions")
    )
    return answer_requests(
        with_saved_statements(requests_df, saved_questions_df),
        open_service(spark, data_dir, seconds=seconds),
    )


def result_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each gold column for charting tools: its class (date, numeric or categorical) and non-null count."""
    return union_all(
        profile_columns(df.drop("run_id")).selectExpr(
            f"{quoted(name)} AS table_name", "*"
        )
        for name, df in open_tables(spark, data_dir).named(GOLD_TABLES).items()
    )
