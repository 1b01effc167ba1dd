"""Tests for SQL validation, query results and retries. Malicious statements are synthetic and never take effect."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from tillbook.gold.schema import ORDER_360
from tillbook.operators.frames import create_literal_df, project
from tillbook.questions.answering import (
    answer_requests,
    run_suite,
    get_suite_answers,
    with_saved_statements,
)
from tillbook.questions.breakdowns import (
    answer_breakdowns,
    match_breakdown,
    parameterize_date_literal,
)
from tillbook.questions.catalog import (
    BREAKDOWN_SQL_TEMPLATE,
    QUESTIONS,
    proposed_statement,
)
from tillbook.questions.queries import open_service
from tillbook.questions.results import to_json_rows, profile_columns
from tillbook.questions.service import STATEMENT_ERRORS, GoldService, RefusedStatement
from tillbook.sources.inputs import SCHEMAS, read_input
from tillbook.sources.scratch import materialize

EPOCH = date(1970, 1, 1)

EXPECTED_VERDICTS = {
    None: "EMPTY",
    " ;;\u3000": "EMPTY",
    "SELECT 1 FROM gold.t; ;": "MULTIPLE_STATEMENTS",
    "SELECT ';' FROM gold.t": "MULTIPLE_STATEMENTS",
    "(SELECT 1 FROM gold.t)": "NOT_A_QUERY",
    "selecté FROM gold.t": "NOT_A_QUERY",
    "SELECT 'price Drop' FROM gold.t": "FORBIDDEN_OPERATION",
    'SELECT 1 FROM "gold".t': "NO_GOLD_SCHEMA",
    "SELECT valid_from gold.t": "NO_GOLD_SCHEMA",
    "SELECT 1 FROM gold.t JOIN golden.u": "OTHER_SCHEMA",
    "SELECT extract(DOW FROM t.day) FROM gold.t": "OTHER_SCHEMA",
    "\n with x AS (SELECT last_update, created FROM\u00a0GOLD . t) SELECT 1;;": "ALLOWED",
    "SELECT 1 FROM gold.t, silver.u": "ALLOWED",
}


@pytest.fixture(scope="module")
def service(spark, sample_with_silver):
    return open_service(spark, sample_with_silver)


def answers(service, *requests: dict) -> list:
    log_rows = [
        {"request_id": request_id, "question": "?", **request}
        for request_id, request in enumerate(requests)
    ]
    return sorted(
        answer_requests(
            create_literal_df(service.spark, log_rows, SCHEMAS["question_log"]), service
        ).collect()
    )


def test_sql_validation_verdicts(service):
    assert {
        row.sql_text: row.verdict for row in service.check(list(EXPECTED_VERDICTS))
    } == EXPECTED_VERDICTS


def test_answer_preserves_sort_order_and_string_literals(service):
    statement = "SELECT order_id, 'from gold.x' AS note FROM GOLD . order_360 ORDER BY order_360.order_id DESC"
    top_order_ids = sorted(
        (row.order_id for row in service.gold["order_360"].collect()), reverse=True
    )[:1000]
    expected = [
        (position, order_id, "from gold.x")
        for position, order_id in enumerate(top_order_ids, start=1)
    ]
    assert service.answer(statement, 1000).collect() == expected


@pytest.mark.parametrize("row_limit", [0, 1001])
def test_rejects_out_of_range_row_limits(service, row_limit):
    with pytest.raises(RefusedStatement):
        service.answer("SELECT * FROM gold.order_360", row_limit)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM gold.order_360, parquet.`{folder}/raw_orders.parquet`",
        "SELECT * FROM gold.order_360, private_view",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.name') FROM gold.order_360",
        "WITH t AS (SELECT (SELECT try_reflect('java.util.UUID', 'randomUUID')) FROM gold.order_360) SELECT * FROM t",
        "SELECT IDENTIFIER('java_' || 'method')('java.util.UUID', 'randomUUID') FROM gold.order_360",
        "SELECT TRANSFORM(order_id) USING /* */ 'cat' FROM gold.order_360",
    ],
)
def test_statements_that_bypass_validation_can_only_access_gold(
    spark, service, sample_dir, statement
):
    spark.range(1).createOrReplaceTempView("private_view")
    (checked,) = service.check([statement.format(folder=sample_dir)])
    assert checked.verdict == "ALLOWED"
    with pytest.raises(STATEMENT_ERRORS):
        service.query(checked).collect()


def test_statement_is_cancelled_on_timeout(spark, service):
    timeout_service = GoldService(spark, service.gold, statement_seconds=1)
    (slow_query,) = timeout_service.check(
        ["SELECT max(hash(order_id, id)) FROM gold.order_360, range(1000000000000)"]
    )
    with pytest.raises(STATEMENT_ERRORS, match="cancelled"):
        timeout_service.fetch(slow_query, 1)
    with pytest.raises(STATEMENT_ERRORS, match="cancelled"):
        timeout_service.answer(slow_query.safe_sql)
    assert [
        row.status
        for row in answers(timeout_service, {"sql_text": slow_query.safe_sql})
    ] == ["FAILED"]
    assert service.statement_seconds is None


def test_answer_preserves_sql_semantics(service):
    orders = service.gold["order_360"].collect()
    refunded_count = sum(row.refunded_amount > 0 for row in orders)
    placed_count = sum(row.order_status == "PLACED" for row in orders)
    shadowing_cte_sql = (
        "WITH order_360 AS (SELECT * FROM gold.order_360 WHERE refunded_amount > 0) "
        "SELECT (SELECT count(*) FROM order_360) AS refunded, count(*) AS all_orders FROM gold.order_360"
    )
    expected = {
        shadowing_cte_sql: (refunded_count, len(orders)),
        "SELECT count(*) AS n -- today's orders\nFROM gold.order_360 WHERE order_status = 'PLACED'": (
            placed_count,
        ),
        "SELECT 'paid using card' AS note, count(*) AS n FROM gold.order_360": (
            "paid using card",
            len(orders),
        ),
        "SELECT order_id AS identifier FROM gold.order_360 ORDER BY 1": (
            min(row.order_id for row in orders),
        ),
    }
    assert {
        statement: service.answer(statement, 1).first()[1:] for statement in expected
    } == expected


def test_proposed_sql_matches_question_or_is_null_if_unsupported(spark):
    sum_template = "SELECT sales_channel, SUM(net_revenue) AS total FROM gold.order_360{} GROUP BY sales_channel ORDER BY total {}"
    base_question = "net revenue by sales channel"
    expected = {
        **{
            f"{base_question} {word} 2025-03-01": sum_template.format(
                f" WHERE order_date {op} DATE '2025-03-01'", "DESC"
            )
            for word, op in {
                "since": ">=",
                "before": "<",
                "on": "=",
                "after": ">",
                "on or before": "<=",
            }.items()
        },
        f"Average {base_question}": sum_template.format("", "DESC")
        .replace("SUM", "AVG")
        .replace("total", "average"),
        "which sales channel has the lowest net revenue": sum_template.format(
            "", "ASC NULLS LAST"
        ),
        **dict.fromkeys(
            f"{base_question} {suffix}"
            for suffix in (
                "around 2025-03-01",
                "from 2025-03-01 until 2025-03-09",
                "last week",
                "top 3",
                "and store id",
            )
        ),
    }
    questions = create_literal_df(
        spark, [{"question": question} for question in expected], "question STRING"
    )
    assert (
        dict(questions.selectExpr("question", proposed_statement("question")).collect())
        == expected
    )


def test_repair_receives_error_and_answer_lists_tables_used(service):
    def repair(question: str, failed_sql: str, error: str) -> str:
        return f"IF(contains({error}, 'ordr_id'), replace({failed_sql}, 'ordr_id', {question}), NULL)"

    invalid_sql = "SELECT ordr_id FROM gold.order_360 WHERE 'gold.product_daily' IN (SELECT customer_id FROM gold.customer_daily)"
    request = {"request_id": 1, "question": "order_id", "sql_text": invalid_sql}
    log = create_literal_df(service.spark, [request], SCHEMAS["question_log"])
    row = answer_requests(log, service, repair=repair).first()
    assert (row.status, row.attempts, row.answer, row.columns) == (
        "ANSWERED",
        2,
        "[]",
        ["order_id"],
    )
    assert row.tables_used == ["gold.customer_daily", "gold.order_360"]


def test_breakdown_is_matched_by_query_plan_not_sql_text(service):
    equivalent_sql = (
        "select o.store_id shop, sum(o.NET_REVENUE) takings /* note */ from gold.order_360 o "
        "where '2025-03-01' <= order_date group by 1 order by 2 desc"
    )
    variants = [
        equivalent_sql.replace(*change)
        for change in (("<=", "<"), ("sum(", "max("), ("desc", "desc limit 1"))
    ]
    statements = create_literal_df(
        service.spark,
        [{"safe_sql": text} for text in (equivalent_sql, *variants)],
        "safe_sql STRING",
    )
    matched, *variant_matches = (
        match_breakdown(row.form, service)
        for row in parameterize_date_literal(statements).collect()
    )
    assert (matched["measure"], matched["columns"], variant_matches) == (
        "net_revenue",
        ["shop", "takings"],
        [None] * 3,
    )


def test_serializes_all_value_types_to_json(spark):
    values = spark.sql(
        """SELECT 1.50 AS `a.b`, DATE '2025-03-01' AS day, TIMESTAMP '2025-03-01 10:00:00.5' AS exact,
        double('NaN') AS nan,
        array(named_struct('at', TIMESTAMP '2025-03-01 10:00:00')) AS nested, map('k', 2.5) AS pairs, NULL AS nothing"""
    )
    assert json.loads(to_json_rows(values).first()[0]) == {
        "a.b": 1.5,
        "day": "2025-03-01",
        "exact": "2025-03-01T10:00:00.500000+00:00",
        "nan": None,
        "nested": [{"at": "2025-03-01T10:00:00+00:00"}],
        "pairs": {"k": 2.5},
        "nothing": None,
    }


def test_classifies_columns_as_date_numeric_or_categorical(spark):
    df = spark.sql(
        "SELECT 1 AS LeadTime, 2.5 AS price, true AS flag, '' AS text, CAST(NULL AS DATE) AS day"
    )
    assert [tuple(row[:2]) for row in profile_columns(df).collect()] == [
        ("LeadTime", "date"),
        ("price", "numeric"),
        *((name, "categorical") for name in ("flag", "text", "day")),
    ]


def test_suite_continues_after_failure(service):
    questions = {
        "Unknown column?": "SELECT nothing FROM gold.order_360",
        "Breaks while running?": "SELECT 1 / (item_count - item_count) FROM gold.order_360",
        "Refused?": "DROP TABLE gold.order_360",
        "Fine?": "SELECT order_id FROM gold.order_360",
    }
    rows = run_suite(service, questions).collect()
    assert [(row.status, row.returned_rows) for row in rows] == [("FAIL", None)] * 3 + [
        ("PASS", 100)
    ]


def test_suite_answers_match_reported_row_counts(service):
    row_counts = {
        row.question_id: row.total_rows for row in run_suite(service).collect()
    }
    rows = get_suite_answers(service).collect()
    assert len(row_counts) == len(QUESTIONS) == 25
    assert {
        question_id: sum(row.question_id == question_id for row in rows)
        for question_id in row_counts
    } == row_counts
    total_revenue = sum(
        json.loads(row.answer_row)["net_revenue"]
        for row in rows
        if row.question_id == 1
    )
    assert total_revenue == pytest.approx(
        float(service.gold["order_360"].selectExpr("sum(net_revenue)").first()[0])
    )


def test_request_statuses_attempts_and_row_counts(service):
    invalid_sql = "SELECT nothing FROM gold.order_360"
    valid_sql = "SELECT order_id FROM gold.order_360"
    rows = answers(
        service,
        {"sql_text": valid_sql, "max_rows": 2},
        {"sql_text": valid_sql},
        {"sql_text": valid_sql, "max_rows": 0},
        {"sql_text": "TRUNCATE gold.order_360", "question": "net revenue by store id"},
        {
            "sql_text": invalid_sql,
            "question": "Net revenue by sales channel since 2025-04-01, please",
        },
        {
            "sql_text": invalid_sql,
            "question": "Net revenue by sales channel since 2025-02-30",
        },
        {"sql_text": invalid_sql, "question": "Will it rain?"},
        {"question": " WHEN was the data last refreshed? "},
        {"question": "Will it rain?"},
    )
    assert [(row.status, row.attempts, row.row_count) for row in rows] == [
        ("ANSWERED", 1, 2),
        ("ANSWERED", 1, 100),
        ("BAD_ROW_LIMIT", 1, None),
        ("REFUSED", 1, None),
        ("ANSWERED", 2, 5),
        ("FAILED", 2, None),
        ("FAILED", 1, None),
        ("ANSWERED", 1, 1),
        ("REFUSED", 1, None),
    ]


def test_batched_breakdowns_match_individual_queries(service):
    breakdown_specs = [
        ("order_360", "store_id", "discount_amount", "order_date"),
        ("product_daily", "stockout_flag", "refunded_units", "metric_date"),
        ("channel_campaign_daily", "metric_date", "refunds", "metric_date"),
    ]
    statements = [
        BREAKDOWN_SQL_TEMPLATE.format(
            table=table,
            dimension=dimension,
            measure=measure,
            date_column=date_column,
            since=since,
        )
        for table, dimension, measure, date_column in breakdown_specs
        for since in ("2020-01-01", "2025-04-28", "2030-01-01")
    ]
    statements.append(f"with part as ({statements[0]})\nSELECT * FROM part")
    batched_results = answers(
        service,
        *({"sql_text": statement, "max_rows": 1000} for statement in statements),
    )
    for row, checked in zip(batched_results, service.check(statements), strict=True):
        actual, expected = json.loads(row.answer), [
            json.loads(text)
            for (text,) in to_json_rows(service.query(checked)).collect()
        ]
        assert [entry["total"] for entry in actual] == [
            entry["total"] for entry in expected
        ]
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_each_logged_request_has_one_result_within_row_limit(
    spark, service, sample_dir
):
    requests = read_input(spark, sample_dir, "question_log")
    rows = answer_requests(requests, service).collect()
    assert sorted(row.request_id for row in rows) == sorted(
        row.request_id for row in requests.collect()
    )
    answered = [row for row in rows if row.status == "ANSWERED"]
    assert len(answered) > len(rows) / 2
    assert all(
        len(json.loads(row.answer)) == row.row_count <= row.row_limit
        for row in answered
    )


def test_saved_statements_and_logged_repairs_propagate_metric_definitions(
    spark, service
):
    valid_sql = "SELECT count(*) AS n FROM gold.order_360"
    invalid_sql = "SELECT int(order_id) FROM gold.order_360"
    saved = [
        {
            "saved_id": 1,
            "question": "How many?",
            "sql_text": invalid_sql,
            "explanation": "old",
        },
        {
            "saved_id": 2,
            "question": "how  MANY?",
            "sql_text": valid_sql,
            "explanation": "saved",
        },
    ]
    repair = {"sql_text": valid_sql, "explanation": "repaired"}
    requests = [
        {
            "request_id": request_id,
            "question": " How many?",
            "sql_text": text,
            "explanation": "logged",
            "repair": repair,
        }
        for request_id, text in enumerate([None, valid_sql, invalid_sql])
    ]
    resolved_requests = with_saved_statements(
        create_literal_df(spark, requests, SCHEMAS["assistant_log"]),
        create_literal_df(spark, saved, SCHEMAS["saved_questions"]),
    )
    rows = sorted(answer_requests(resolved_requests, service).collect())
    assert [(row.attempts, row.metric_definition) for row in rows] == [
        (1, "saved"),
        (1, "logged"),
        (2, "repaired"),
    ]


def create_orders_service(spark, num_orders: int) -> GoldService:
    """Create a service over orders from 2,500 customers on 64 days around the Unix epoch, with many tied amounts."""
    column_exprs = {
        "order_id": "concat('O', id)",
        "customer_id": "concat('C', nullif(id % 2500, 7))",
        "order_date": "date_from_unix_date(pmod(hash(id), 64) - 20)",
        "net_revenue": "nullif(pmod(hash(id, 1), 30) - 5, 0)",
    }
    orders = project(
        spark.range(num_orders),
        **{**dict.fromkeys(ORDER_360.columns, "NULL"), **column_exprs},
    )
    return GoldService(spark, {"order_360": materialize(ORDER_360.conform(orders))})


def build_customer_revenue_requests(days: range) -> list[dict]:
    spec = {
        "table": "order_360",
        "dimension": "customer_id",
        "measure": "net_revenue",
        "date_column": "order_date",
    }
    return [
        {
            "sql_text": BREAKDOWN_SQL_TEMPLATE.format(
                **spec, since=EPOCH + timedelta(day)
            ),
            "max_rows": 1000,
        }
        for day in days
    ]


def test_breakdowns_exceeding_row_limit_return_top_groups(spark):
    service = create_orders_service(spark, 8000)
    days = range(-22, 46)
    orders = (
        service.gold["order_360"]
        .select("customer_id", "order_date", "net_revenue")
        .collect()
    )
    for day, row in zip(
        days, answers(service, *build_customer_revenue_requests(days)), strict=True
    ):
        amounts = {}
        for customer, order_date, amount in orders:
            if (order_date - EPOCH).days >= day:
                amounts.setdefault(customer, []).extend(
                    [] if amount is None else [amount]
                )
        expected = [
            {"customer_id": key, "total": sum(values) if values else None}
            for key, values in amounts.items()
        ]
        expected.sort(
            key=lambda entry: (
                entry["total"] is None,
                -(entry["total"] or 0),
                json.dumps(entry["customer_id"]),
            )
        )
        assert json.loads(row.answer) == expected[:1000]


def test_initial_and_retried_breakdowns_share_one_scan(spark, monkeypatch):
    scans = []

    def spy_answer_breakdowns(*args):
        scans.append(args)
        return answer_breakdowns(*args)

    monkeypatch.setattr(
        "tillbook.questions.answering.answer_breakdowns", spy_answer_breakdowns
    )
    retried_request = {
        "sql_text": "SELECT nothing FROM gold.order_360",
        "question": f"net revenue by customer id since {EPOCH}",
        "max_rows": 1000,
    }
    first, second = answers(
        create_orders_service(spark, 100),
        *build_customer_revenue_requests(range(1)),
        retried_request,
    )
    assert (first.status, first.attempts, second.attempts, len(scans)) == (
        "ANSWERED",
        1,
        2,
        1,
    )
    assert first.answer == second.answer


def test_planned_statement_count_does_not_grow_with_customer_count(spark, monkeypatch):
    service = create_orders_service(spark, 5000)
    planned = []
    original_plan = service.plan
    monkeypatch.setattr(
        service,
        "plan",
        lambda statement: planned.append(statement) or original_plan(statement),
    )
    statement = (
        "SELECT order_id FROM gold.order_360 WHERE customer_id = 'C{}' ORDER BY 1"
    )
    customers = range(100, 140)
    rows = answers(
        service, *({"sql_text": statement.format(number)} for number in customers)
    )
    expected = [
        [{"order_id": f"O{number}"}, {"order_id": f"O{number + 2500}"}]
        for number in customers
    ]
    assert [json.loads(row.answer) for row in rows] == expected
    assert len(planned) == 2


def test_batched_selections_match_individual_queries(spark):
    service = create_orders_service(spark, 20_000)
    templates = [
        "select Order_Date, o.net_revenue, order_id from gold.order_360 o where '{}' = customer_id "
        "order by 2 desc nulls first, o.order_id",
        "SELECT store_id, net_revenue FROM gold.order_360 WHERE customer_id = '{}' ORDER BY order_id DESC",
        "SELECT order_id FROM gold.order_360 WHERE customer_id = trim('{}') ORDER BY 1",
        "SELECT order_id FROM gold.order_360 WHERE customer_id = '{}' ORDER BY 1 LIMIT 2",
        "SELECT order_id FROM gold.order_360 WHERE customer_id > '{}' ORDER BY 1",
        "SELECT order_id FROM gold.order_360 /* WHERE customer_id = '{}' */ ORDER BY 1",
    ]
    statements = [
        template.format(value)
        for template in templates
        for value in ("C1", " C2", r"\u00433")
    ]
    batched_results = answers(
        service, *({"sql_text": statement, "max_rows": 5} for statement in statements)
    )
    for row, checked in zip(batched_results, service.check(statements), strict=True):
        assert row.answer == f"[{','.join(service.fetch(checked, 5))}]"
        assert (row.columns, row.tables_used) == (
            service.query(checked).columns,
            ["gold.order_360"],
        )
