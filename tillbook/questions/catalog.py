"""The 25 predefined business questions, and rule-based SQL generation for free-text questions."""

from __future__ import annotations

from collections.abc import Callable

from tillbook.functions.parsing import quoted, trim_whitespace
from tillbook.gold.schema import GOLD_TABLES, MONEY, GoldTable


def _build_group_by_sql(
    table: str,
    group_by: str,
    order: str,
    where: str,
    having: str,
    measure: dict[str, str],
) -> str:
    ((alias, aggregate),) = measure.items()
    clauses = {
        "FROM": f"gold.{table}",
        "WHERE": where,
        "GROUP BY": group_by,
        "HAVING": having,
        "ORDER BY": order.format(alias),
    }
    return f"SELECT {group_by}, {aggregate} AS {alias} " + " ".join(
        f"{keyword} {text}" for keyword, text in clauses.items() if text
    )


def _build_ranking_sql(
    table: str, group_by: str, where: str = "", having: str = "", **measure: str
) -> str:
    """Build a query ranking groups by one measure, descending. Group keys break ties so limits are deterministic."""
    return _build_group_by_sql(
        table, group_by, f"{{}} DESC, {group_by}", where, having, measure
    )


def _build_listing_sql(
    table: str, group_by: str, where: str = "", **measure: str
) -> str:
    """Build a query aggregating one measure per group, ordered by the group keys."""
    return _build_group_by_sql(table, group_by, group_by, where, "", measure)


def _build_daily_kpi_sql(column: str, order: str = "metric_date") -> str:
    return (
        f"SELECT metric_date, {column} FROM gold.executive_kpis_daily ORDER BY {order}"
    )


# Maps each predefined question to its SQL statement. Question IDs start at 1.
QUESTIONS = {
    "What is total net revenue by sales channel?": _build_ranking_sql(
        "order_360", "sales_channel", net_revenue="sum(net_revenue)"
    ),
    "Which channels had the highest refund rate?": _build_ranking_sql(
        "order_360",
        "sales_channel",
        refund_rate="count_if(refunded_amount > 0) / count(*)",
    ),
    "How many orders were placed each day?": _build_listing_sql(
        "order_360", "order_date", total_orders="count(*)"
    ),
    "What is the average order value by channel?": _build_ranking_sql(
        "order_360", "sales_channel", average_order_value="avg(net_revenue)"
    ),
    "Which products had stockouts?": (
        "SELECT product_id, metric_date FROM gold.product_daily WHERE stockout_flag ORDER BY metric_date, product_id"
    ),
    "Which product categories generated the most revenue?": _build_ranking_sql(
        "product_daily", "active_category", net_revenue="sum(net_revenue)"
    ),
    "How many customers were active each day?": _build_listing_sql(
        "customer_daily",
        "metric_date",
        where="order_count > 0",
        active_customers="count(*)",
    ),
    "What is the repeat customer rate by day?": _build_listing_sql(
        "customer_daily",
        "metric_date",
        repeat_customer_rate="count_if(repeat_customer_flag) / count(*)",
    ),
    "Which campaigns had the best roas?": _build_ranking_sql(
        "channel_campaign_daily",
        "campaign_id",
        having="sum(campaign_spend) > 0",
        roas="try_divide(sum(net_revenue), sum(campaign_spend))",
    ),
    "Which channel and campaign combination drove the most orders?": _build_ranking_sql(
        "channel_campaign_daily",
        "sales_channel, campaign_id",
        orders="sum(attributed_orders)",
    ),
    "What was the daily net revenue?": _build_daily_kpi_sql("net_revenue"),
    "What was the daily refund rate?": _build_daily_kpi_sql("refund_rate"),
    "What was the daily return rate?": _build_daily_kpi_sql("return_rate"),
    "What was the daily stockout rate?": _build_daily_kpi_sql("stockout_rate"),
    "Which orders were fully refunded?": (
        "SELECT order_id, refunded_amount, net_revenue FROM gold.order_360 "
        "WHERE refunded_amount > 0 AND net_revenue <= 0 ORDER BY order_id"
    ),
    "Which customers generated the most net revenue?": _build_ranking_sql(
        "customer_daily", "customer_id", net_revenue="sum(net_revenue)"
    ),
    "Which customers contacted support after ordering?": _build_ranking_sql(
        "customer_daily",
        "customer_id",
        where="support_contacts > 0",
        support_contacts="sum(support_contacts)",
    ),
    "Which categories had the highest refund amount?": _build_ranking_sql(
        "product_daily",
        "active_category",
        refund_amount="sum(gross_revenue) - sum(net_revenue)",
    ),
    "How much campaign spend was recorded?": _build_listing_sql(
        "channel_campaign_daily", "campaign_id", campaign_spend="sum(campaign_spend)"
    ),
    "Which days had the most orders?": _build_daily_kpi_sql(
        "total_orders", order="total_orders DESC, metric_date"
    ),
    "What are the top products by units sold?": _build_ranking_sql(
        "product_daily", "product_id", units_sold="sum(units_sold)"
    ),
    "What is the captured payment total by day?": _build_listing_sql(
        "order_360",
        "order_date",
        captured_payment_amount="sum(captured_payment_amount)",
    ),
    "What is the refund total by day?": _build_listing_sql(
        "order_360", "order_date", refunded_amount="sum(refunded_amount)"
    ),
    "Which channels have the most repeat customers?": _build_ranking_sql(
        "customer_daily",
        "active_channel",
        where="repeat_customer_flag",
        repeat_customers="count(DISTINCT customer_id)",
    ),
    "When was the data last refreshed?": (
        "SELECT max(data_freshness_utc) AS last_refresh_utc FROM gold.executive_kpis_daily"
    ),
}

BUSIEST_DAYS_SQL = _build_daily_kpi_sql(
    "total_orders, net_revenue, refund_rate, data_freshness_utc",
    "total_orders DESC, metric_date",
)

# Sums one measure by one dimension from a start date onward.
BREAKDOWN_SQL_TEMPLATE = (
    "SELECT {dimension}, SUM({measure}) AS total FROM gold.{table} "
    "WHERE {date_column} >= DATE '{since}' GROUP BY {dimension} ORDER BY total DESC"
)

# Maps the phrase preceding a date to its SQL comparison operator.
_COMPARISON_OPERATORS = {
    "since": ">=",
    "from": ">=",
    "starting": ">=",
    "starting on": ">=",
    "on or after": ">=",
    "after": ">",
    "on": "=",
    "before": "<",
    "on or before": "<=",
    "until": "<=",
    "up to": "<=",
    "through": "<=",
}
_AVERAGE_WORDS = "average|avg|mean"
_ASCENDING_WORDS = "lowest|least|smallest|fewest|worst|bottom|ascending"
# Keywords implying logic that a breakdown query cannot express.
_UNSUPPORTED_WORDS = (
    "median|min|minimum|max|maximum|share|percent|percentage|growth|change|distinct|not|no|except|excluding|without|"
    "only|between|than|above|below|under|at least|at most|last|next|today|yesterday|weeks?|months?|quarters?|years?|"
    "daily|weekly|monthly|january|february|march|april|may|june|july|august|september|october|november|december"
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def measures_of(table: GoldTable) -> list[str]:
    """Return the additive measure columns of a gold table."""
    return [
        column
        for column, type_ in table.columns.items()
        if type_ in ("INT", MONEY) and "average" not in column
    ]


def dimensions_of(table: GoldTable) -> list[str]:
    """Return the dimension columns a gold table can be grouped by."""
    return [
        column
        for column, type_ in table.columns.items()
        if type_ in ("STRING", "DATE", "BOOLEAN")
    ]


def normalize_question_expr(question: str) -> str:
    """Return a SQL expression that normalizes a question's case, whitespace and underscores."""
    return rf"regexp_replace(lower({trim_whitespace(question)}), r'[\p{{IsWhite_Space}}_]++', ' ')"


def proposed_statement(question: str) -> str:
    """Return a SQL expression that translates a question into a statement, or null if it is unsupported.

    Predefined questions map to their catalog SQL, ignoring case and whitespace. Any other question that names
    one measure and one dimension of a gold table becomes a grouped sum or average, sorted descending or
    ascending, with an optional date filter. Questions with additional conditions are unsupported.
    """
    catalog_map_args = ", ".join(
        f"{quoted(text.lower())}, {quoted(statement)}"
        for text, statement in QUESTIONS.items()
    )

    def build_keyword_condition(pattern: str) -> str:
        return rf"words RLIKE r'\b(?:{pattern})\b'"

    def build_column_match_expr(
        get_columns: Callable[[GoldTable], list[str]], table: GoldTable
    ) -> str:
        """Build an expression for the mentioned column: null unless it is the only match across gold and in this table."""
        column_pattern = "|".join(
            sorted(
                {
                    name
                    for gold_table in GOLD_TABLES.values()
                    for name in get_columns(gold_table)
                }
            )
        )
        matches_expr = rf"array_distinct(regexp_extract_all(words, r'\b(?:{column_pattern.replace('_', ' ')})\b', 0))"
        column_name_expr = f"replace(array_join({matches_expr}, ','), ' ', '_')"
        return (
            f"regexp_substr({column_name_expr}, '^(?:{'|'.join(get_columns(table))})$')"
        )

    date_filter_pattern = rf"\b({'|'.join(_COMPARISON_OPERATORS)}) ({_DATE_PATTERN})\b"
    operator_map_args = ", ".join(
        f"'{phrase}', '{operator}'"
        for phrase, operator in _COMPARISON_OPERATORS.items()
    )
    phrase_expr, date_expr = (
        f"regexp_extract(words, r'{date_filter_pattern}', {group})" for group in (1, 2)
    )
    is_supported = rf"words RLIKE r'^\D*(?:{date_filter_pattern}\D*)?$' AND NOT {build_keyword_condition(_UNSUPPORTED_WORDS)}"
    aggregate = f"IF({build_keyword_condition(_AVERAGE_WORDS)}, 'AVG', 'SUM')"
    alias = f"IF({build_keyword_condition(_AVERAGE_WORDS)}, 'average', 'total')"
    direction = (
        f"IF({build_keyword_condition(_ASCENDING_WORDS)}, ' ASC NULLS LAST', ' DESC')"
    )

    def build_breakdown_expr(name: str, table: GoldTable) -> str:
        dimension = build_column_match_expr(dimensions_of, table)
        measure = build_column_match_expr(measures_of, table)
        condition = f"concat(' WHERE {table.date_column} ', map({operator_map_args})[{phrase_expr}], ' DATE ', quote({date_expr}))"
        return f"""concat(
            'SELECT ', {dimension}, ', ', {aggregate}, '(', {measure}, ') AS ', {alias}, ' FROM gold.{name}',
            coalesce({condition}, ''), ' GROUP BY ', {dimension}, ' ORDER BY ', {alias}, {direction}
        )"""

    breakdown_exprs = ", ".join(
        build_breakdown_expr(name, table) for name, table in GOLD_TABLES.items()
    )
    statement_expr = f"coalesce(map({catalog_map_args})[words], IF({is_supported}, coalesce({breakdown_exprs}), NULL))"
    return f"transform(array({normalize_question_expr(question)}), words -> {statement_expr})[0]"


def repaired_statement(question: str, failed_statement: str, error: str) -> str:
    """Return a SQL expression for the proposed replacement statement, or null if it equals the failed one."""
    return f"array_remove(array({proposed_statement(question)}, NULL), {failed_statement})[0]"
