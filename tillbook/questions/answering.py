"""Answer a question log in batch: resolve each SQL statement, validate it, execute it, and retry once on failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tillbook.functions.parsing import quoted
from tillbook.operators.frames import create_literal_df, project, summarize, union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_key
from tillbook.operators.running import add_running_aggregates_in_blocks
from tillbook.questions.breakdowns import (
    BREAKDOWN_SCHEMA,
    answer_breakdowns,
    match_breakdown,
    parameterize_date_literal,
)
from tillbook.questions.catalog import (
    QUESTIONS,
    proposed_statement,
    repaired_statement,
    normalize_question_expr,
)
from tillbook.questions.guard import DEFAULT_ROW_LIMIT, validate_sql_requests
from tillbook.questions.results import to_json_rows
from tillbook.questions.selections import (
    answer_point_lookups,
    match_point_lookup,
    parameterize_string_literal,
)
from tillbook.questions.service import STATEMENT_ERRORS, GoldService
from tillbook.session import run_in_parallel
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.stored import AppendTable

_LOG = logging.getLogger(__name__)

STATEMENTS_PER_CHUNK = 256

_REQUEST_COLUMNS = ("request_id", "question", "max_rows")
_ANSWER_COLUMNS = ("safe_sql", "attempts", "columns", "tables_used", "rows")


class _AttemptResult(NamedTuple):
    """Validated requests with their ``error``, query results, and breakdowns deferred to a shared scan."""

    requests: DataFrame
    answers: DataFrame
    breakdowns: DataFrame


def answer_requests(
    requests: DataFrame,
    service: GoldService,
    propose: Callable[[str], str] = proposed_statement,
    repair: Callable[[str, str, str], str] = repaired_statement,
) -> DataFrame:
    """Return one row per logged request with its status, its answer as a JSON array, and query metadata.

    The first attempt uses the logged ``sql_text``; if that is null, ``propose`` generates SQL from the question.
    If execution fails, ``repair`` receives the question, the failed statement and its error, and may return
    one replacement. Both take SQL expressions and return an expression that evaluates to a statement, and may
    call a language model through a registered UDF. The log may also include an ``explanation`` of the metric and
    a precomputed ``repair`` struct (``sql_text``, ``explanation``), which takes precedence over the callback.

    ``status`` is ANSWERED, BAD_ROW_LIMIT, REFUSED (by the SQL guard) or FAILED; ``detail`` gives the reason.
    """
    optional_types = {
        "explanation": "STRING",
        "repair": "STRUCT<sql_text STRING, explanation STRING>",
    }
    optional_exprs = {
        name: name if name in requests.columns else f"CAST(NULL AS {data_type})"
        for name, data_type in optional_types.items()
    }
    requests_with_sql = project(
        requests,
        *_REQUEST_COLUMNS,
        **optional_exprs,
        sql_text=f"coalesce(sql_text, {propose('question')})",
    )
    retry_expr = f"IF(error IS NULL, NULL, coalesce(repair.sql_text, {repair('question', 'safe_sql', 'error')}))"
    attempts = [_run_attempt(requests_with_sql, service, 1)]
    first_attempt = materialize(
        project(attempts[0].requests, "*", retry_sql=retry_expr)
    )
    outcomes = project(
        first_attempt.filter("retry_sql IS NULL"), "*", first_error="string(NULL)"
    )
    retries = project(
        first_attempt.filter("retry_sql IS NOT NULL"),
        *_REQUEST_COLUMNS,
        sql_text="retry_sql",
        explanation="IF(repair.sql_text IS NULL, NULL, repair.explanation)",
        first_error="error",
    )
    if not retries.isEmpty():
        attempts.append(_run_attempt(retries, service, 2))
        outcomes = union_all([outcomes, attempts[1].requests])
    return project(
        _with_answers(outcomes, attempts, service),
        "request_id",
        status="""CASE
            WHEN row_limit IS NULL THEN 'BAD_ROW_LIMIT'
            WHEN safe_sql IS NULL THEN 'REFUSED'
            WHEN error IS NULL THEN 'ANSWERED'
            ELSE 'FAILED'
        END""",
        attempts="attempts",
        detail="coalesce(nullif(verdict, 'ALLOWED'), error, concat('The first statement failed: ', first_error))",
        statement="safe_sql",
        row_limit="row_limit",
        row_count="array_size(rows)",
        answer="concat('[', array_join(rows, ','), ']')",
        columns="IF(rows IS NULL, NULL, columns)",
        tables_used="IF(rows IS NULL, NULL, tables_used)",
        metric_definition="IF(rows IS NULL, NULL, explanation)",
    )


def with_saved_statements(
    requests: DataFrame, saved_statements: DataFrame
) -> DataFrame:
    """Fill requests that have no SQL with the latest saved statement and explanation for their question."""
    normalized_df = project(
        saved_statements.filter("sql_text IS NOT NULL"),
        "saved_id",
        wording=normalize_question_expr("question"),
        saved="struct(*)",
    )
    latest_statements = first_per_key(normalized_df, ["wording"], "saved_id DESC")
    joined_df = lookup_join(
        project(requests, "*", wording=normalize_question_expr("question")),
        latest_statements,
        ["wording"],
    )
    fill_exprs = {
        name: f"IF(sql_text IS NULL, saved.{name}, {name})"
        for name in ("sql_text", "explanation")
    }
    return project(
        joined_df,
        *(column for column in requests.columns if column not in fill_exprs),
        **fill_exprs,
    )


def _run_attempt(
    requests: DataFrame, service: GoldService, attempt_number: int
) -> _AttemptResult:
    """Validate requests and execute each distinct statement once. Breakdowns cannot fail, so they are deferred."""
    validated_requests = materialize(
        project(
            validate_sql_requests(requests), "*", attempts=str(attempt_number)
        ).drop("sql_text")
    )
    runnable_requests = validated_requests.filter(
        "safe_sql IS NOT NULL AND row_limit IS NOT NULL"
    )
    distinct_statements = summarize(
        runnable_requests, "safe_sql", "attempts", row_limit="max(row_limit)"
    )
    statements = materialize(
        parameterize_string_literal(parameterize_date_literal(distinct_statements))
    )
    # A shared scan cannot enforce per-statement timeouts, so batch only when no timeout is set.
    batchable_statements = statements.filter(str(service.statement_seconds is None))
    templates = (
        batchable_statements.filter("form IS NOT NULL").select("form").distinct()
    )
    breakdowns = _plan_statements(
        templates, lambda row: match_breakdown(row.form, service), BREAKDOWN_SCHEMA
    )
    lookup_results = _run_point_lookups(
        batchable_statements.filter("form IS NULL AND pattern IS NOT NULL"), service
    )
    unbatched_results = _run_statements(
        statements.join(breakdowns, "form", "left_anti").join(
            lookup_results, "safe_sql", "left_anti"
        ),
        service,
    )
    errors = unbatched_results.filter("error IS NOT NULL").select("safe_sql", "error")
    outcomes = project(
        lookup_join(
            validated_requests, errors, ["safe_sql"], spread_nulls_by="request_id"
        ),
        *validated_requests.columns,
        error="IF(row_limit IS NULL, NULL, error)",
    )
    answers = union_all(
        [
            lookup_results.select(*_ANSWER_COLUMNS),
            unbatched_results.select(*_ANSWER_COLUMNS),
        ]
    )
    return _AttemptResult(outcomes, answers, statements.join(breakdowns, "form"))


def _with_answers(
    outcomes: DataFrame, attempts: Sequence[_AttemptResult], service: GoldService
) -> DataFrame:
    """Join result rows to each request. Runs last to avoid storing or shuffling a copy of the result per request."""
    breakdown_results = answer_breakdowns(
        union_all(attempt.breakdowns for attempt in attempts), service.gold
    )
    answers = union_all(
        [
            breakdown_results.select(*_ANSWER_COLUMNS),
            *(attempt.answers for attempt in attempts),
        ]
    )
    return project(
        lookup_join(
            outcomes, answers, ["safe_sql", "attempts"], spread_nulls_by="request_id"
        ),
        *outcomes.columns,
        "columns",
        "tables_used",
        rows="slice(rows, 1, row_limit)",
    )


def _plan_statements(
    statements: DataFrame, plan_fn: Callable[[Row], dict | None], schema: str
) -> DataFrame:
    """Return the non-empty results of ``plan_fn`` per statement. Planning runs on the driver, so it is chunked."""
    spark = statements.sparkSession
    results_table = AppendTable(spark, new_scratch_path(spark))
    for chunk in batched(statements.toLocalIterator(), STATEMENTS_PER_CHUNK):
        results_table.append(
            create_literal_df(
                spark,
                list(filter(None, run_in_parallel(spark, plan_fn, chunk))),
                schema,
            )
        )
    return (
        results_table.read()
        if results_table.exists()
        else create_literal_df(spark, [], schema)
    )


def _run_point_lookups(statements: DataFrame, service: GoldService) -> DataFrame:
    """Batch point lookups that differ only in their lookup value, running one job per pattern."""
    output_dir = new_scratch_path(service.spark)
    Location(service.spark, output_dir).make_folder()

    def run_lookup_batch(batch: Row) -> dict | None:
        lookup = match_point_lookup(batch.pattern, service)
        if lookup is None:
            return None
        answers = answer_point_lookups(
            statements.filter(statements.pattern == batch.pattern), lookup, service.gold
        )
        answers.write.parquet(f"{output_dir}/name={batch.name}")
        return {
            "name": batch.name,
            "columns": lookup.columns,
            "tables_used": [f"gold.{lookup.table}"],
        }

    repeated_patterns = statements.groupBy("pattern").count().filter("count > 1")
    batches = project(
        repeated_patterns, "pattern", name="concat('p', sha2(pattern, 256))"
    )
    batch_metadata = _plan_statements(
        batches,
        run_lookup_batch,
        "name STRING, columns ARRAY<STRING>, tables_used ARRAY<STRING>",
    )
    answers = service.spark.read.schema(
        "safe_sql STRING, rows ARRAY<STRING>, name STRING"
    ).parquet(output_dir)
    return answers.join(batch_metadata, "name").join(
        statements.select("safe_sql", "attempts"), "safe_sql"
    )


def _run_statements(statements: DataFrame, service: GoldService) -> DataFrame:
    """Run each statement as its own job, writing results from the executors. Failures are isolated per statement."""
    output_dir = new_scratch_path(service.spark)
    Location(service.spark, output_dir).make_folder()

    def run_statement(statement: Row) -> dict:
        try:
            result_df, tables_used = service.plan(statement.safe_sql)
            indexed_df = project(
                to_json_rows(result_df.limit(statement.row_limit)),
                "*",
                place="monotonically_increasing_id()",
            )
            answer = summarize(
                indexed_df,
                rows="sort_array(collect_list(struct(place, answer_row))).answer_row",
            )
            with service.time_limit():
                answer.write.parquet(f"{output_dir}/name={statement.name}")
        except STATEMENT_ERRORS as error:
            return {"name": statement.name, "error": _summarize_error(error)}
        return {
            "name": statement.name,
            "columns": result_df.columns,
            "tables_used": tables_used,
        }

    named_statements = project(
        statements,
        "safe_sql",
        "attempts",
        "row_limit",
        name="concat('s', sha2(safe_sql, 256))",
    )
    outcomes = _plan_statements(
        named_statements,
        run_statement,
        "name STRING, columns ARRAY<STRING>, tables_used ARRAY<STRING>, error STRING",
    )
    answers = service.spark.read.schema("rows ARRAY<STRING>, name STRING").parquet(
        output_dir
    )
    return named_statements.join(outcomes, "name").join(answers, "name", "left")


def _summarize_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


def run_suite(
    service: GoldService,
    questions: Mapping[str, str] = QUESTIONS,
    row_limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Run the predefined questions and report limited and total row counts. Failures are isolated per question."""

    def run_question(indexed_statement: tuple[int, Row]) -> dict:
        question_id, statement = indexed_statement
        try:
            returned_count = len(service.fetch(statement, row_limit))
            with service.time_limit():
                total_count = (
                    returned_count
                    if returned_count < row_limit
                    else service.query(statement).count()
                )
        except STATEMENT_ERRORS as error:
            _LOG.warning("Question %d failed: %s", question_id, _summarize_error(error))
            return {"question_id": question_id, "status": "FAIL"}
        return {
            "question_id": question_id,
            "status": "PASS",
            "total_rows": total_count,
            "returned_rows": returned_count,
        }

    statements = enumerate(service.check(list(questions.values())), start=1)
    outcomes = run_in_parallel(service.spark, run_question, statements)
    return create_literal_df(
        service.spark,
        outcomes,
        "question_id INT, status STRING, total_rows BIGINT, returned_rows BIGINT",
    )


def get_suite_answers(service: GoldService) -> DataFrame:
    """Return every result row of the predefined questions as a JSON object with its 1-based ``position``."""

    def answer_question(indexed_question: tuple[int, tuple[str, Row]]) -> DataFrame:
        question_id, (question, statement) = indexed_question
        # These IDs preserve the order of a sorted result, including across partitions.
        metadata_exprs = {
            "question_id": str(question_id),
            "question": quoted(question),
            "place": "monotonically_increasing_id()",
        }
        return service.in_time(
            project(
                to_json_rows(service.query(statement)), "*", **metadata_exprs, one="1L"
            )
        )

    indexed_questions = enumerate(
        zip(QUESTIONS, service.check(list(QUESTIONS.values()))), start=1
    )
    answers = materialize(
        union_all(run_in_parallel(service.spark, answer_question, indexed_questions))
    )
    numbered_answers = add_running_aggregates_in_blocks(
        answers, ["question_id"], ["place"], position=("sum", "one")
    )
    return numbered_answers.select("question_id", "question", "position", "answer_row")
