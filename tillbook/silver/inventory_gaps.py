"""Detect gaps in daily inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.frames import project, summarize


def missing_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per observed product-location pair and missing snapshot date in the overall date range.

    Instead of joining a calendar table, each pair's dates are aggregated into 64-day bitmasks before
    the shuffle, reducing it by up to 64x, and only dates whose bit is unset are returned.
    The number of bitmasks per pair is bounded by the date range: about six per year.
    """
    days_df = project(
        snapshots, "product_id", "location_id", day="unix_date(snapshot_date)"
    )
    date_range = summarize(
        days_df, period="struct(min(day) AS first_day, max(day) AS last_day)"
    ).scalar()
    bitmasks_df = summarize(
        project(days_df, "*", block="shiftright(day, 6)"),
        "product_id",
        "location_id",
        "block",
        mask="bit_or(shiftleft(1L, day & 63))",
    )
    product_locations_df = summarize(
        bitmasks_df,
        "product_id",
        "location_id",
        counted="map_from_entries(collect_list(struct(block, mask)))",
    )
    return (
        product_locations_df.withColumn("period", date_range)
        .selectExpr(
            "*",
            "explode(sequence(shiftright(period.first_day, 6), shiftright(period.last_day, 6))) AS block",
        )
        .selectExpr(
            "product_id",
            "location_id",
            "period",
            "block",
            "coalesce(counted[block], 0L) AS mask",
        )
        .selectExpr("*", "explode(sequence(block * 64, block * 64 + 63)) AS day")
        .filter(
            "day BETWEEN period.first_day AND period.last_day AND bit_get(mask, day & 63) = 0"
        )
        .selectExpr(
            "product_id", "location_id", "date_from_unix_date(day) AS snapshot_date"
        )
    )
