"""Track series as monthly data arrives. Each series has fixed-size state in the state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sojourn.functions import months
from sojourn.functions.figures import monthly_array
from sojourn.functions.periods import is_monthly
from sojourn.operators.decoding import parse_values, cast_period_columns
from sojourn.operators.keyed import all_not_null
from sojourn.operators.merge import replace_rows
from sojourn.rules import TierRule
from sojourn.schemas import (
    BOOLEAN,
    CITY_YEAR_KEY,
    CODED_SERIES_KEY,
    EXTRACT,
    LONG,
    STAGED_FACTS,
    TEXT,
    schema_of,
)
from sojourn.storage.table import Table, collect_partition_values
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming.changelog import Changelog
from sojourn.streaming.feed import ParquetStreamSource

PROGRESS_SCHEMA = schema_of(
    destination_code=TEXT,
    definition=TEXT,
    market_code=TEXT,
    year=LONG,
    months=LONG,
    last_month=LONG,
    total=LONG,
    unbroken=BOOLEAN,
    seasons=LONG,
    full_year=LONG,
)
TIER_ALERTS_SCHEMA = schema_of(
    destination=TEXT,
    definition=TEXT,
    year=LONG,
    total=LONG,
    months=LONG,
    crossing_month=LONG,
)


def get_progress_changelog(warehouse: Warehouse) -> Changelog:
    """Return the changelog of progress per series."""
    return Changelog.named(
        warehouse, "series_progress", PROGRESS_SCHEMA, CODED_SERIES_KEY
    )


def get_tier_alerts_table(warehouse: Warehouse) -> Table:
    """Return the table of active alerts for cities that have reached the upper tier."""
    return warehouse.table("tier_notices", TIER_ALERTS_SCHEMA, "year")


def track_series(feed: ParquetStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Publish the completeness of each series in a flat extract. Late months fill earlier gaps."""
    rows = parse_values(cast_period_columns(feed.read(EXTRACT)))
    mask = F.col("mask")
    is_contiguous = months.is_unbroken(mask)
    progress = (
        rows.filter(is_monthly() & all_not_null(EXTRACT.names))
        .groupBy(*CODED_SERIES_KEY)
        .agg(months.month_mask().alias("mask"), F.sum("value").alias("total"))
        .select(
            *CODED_SERIES_KEY,
            months.month_count(mask).alias("months"),
            months.last_month(mask).alias("last_month"),
            "total",
            is_contiguous.alias("unbroken"),
            F.when(is_contiguous, months.season_count(mask))
            .otherwise(0)
            .alias("seasons"),
            F.when(months.is_complete(mask), F.col("total")).alias("full_year"),
        )
    )
    return feed.start(progress, get_progress_changelog(warehouse).publish, "update")


def alert_on_tiers(
    feed: ParquetStreamSource, warehouse: Warehouse, rule: TierRule
) -> StreamingQuery:
    """Maintain an alert for each city whose total over staged months reaches the upper tier.

    A revision replaces that month's value. The alert is removed if the total then drops below the
    threshold.
    """
    table = get_tier_alerts_table(warehouse)

    def update_alerts(updates: DataFrame, batch: Delivery) -> None:
        def apply_updates(alerts: DataFrame) -> DataFrame:
            city_totals = replace_rows(alerts, updates, CITY_YEAR_KEY)
            return city_totals.filter(F.col("total") >= rule.threshold)

        table.rewrite(collect_partition_values(updates, "year"), apply_updates, batch)

    is_eligible = (
        (F.col("market") == rule.market) & is_monthly() & all_not_null(CITY_YEAR_KEY)
    )
    latest_values = monthly_array(
        "max(if(month = {month}, struct(batch_id, value), NULL)).value"
    )
    running_totals = monthly_array(
        "aggregate(slice(figures, 1, {month}), 0L, (sum, next) -> sum + coalesce(next, 0))"
    )
    meets_threshold = F.zip_with(
        "figures",
        "running",
        lambda value, total: value.isNotNull() & (total >= rule.threshold),
    )
    city_totals = (
        feed.read(STAGED_FACTS)
        .filter(is_eligible)
        .groupBy(*CITY_YEAR_KEY)
        .agg(latest_values.alias("figures"))
        .withColumn("running", running_totals)
        .select(
            *CITY_YEAR_KEY,
            F.element_at("running", -1).alias("total"),
            F.size(F.array_compact("figures")).cast("long").alias("months"),
            F.array_position(meets_threshold, True).alias("crossing_month"),
        )
    )
    return feed.start(city_totals, update_alerts, "update")
