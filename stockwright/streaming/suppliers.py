"""A live changelog of items that go out of stock or back in stock at a supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import let
from stockwright.operators.suppliers import FEED_ITEM_KEY, normalize_feeds
from stockwright.sources.stored import StoredTable
from stockwright.streaming.live import LiveTable, build_merge_writer

STOCK_CHANGE_SCHEMA = "supplier string, match_key string, feed_date date, previous_date date, in_stock boolean"


def stock_changes(feeds: DataFrame, lookups: DataFrame, folder: str) -> LiveTable:
    """Track the dates on which an item's stock status differs from its previous listed date."""
    table = StoredTable(
        feeds.sparkSession, folder, STOCK_CHANGE_SCHEMA, (*FEED_ITEM_KEY, "feed_date")
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(batch_df, label, delete=F.col("is_withdrawn"))

    return LiveTable(
        table.read,
        [
            build_merge_writer(
                table, build_changelog_updates(feeds, lookups), upsert_batch
            )
        ],
    )


def build_changelog_updates(feeds: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build an update-mode stream of new, corrected and retracted (``is_withdrawn``) changes.

    Spark's state store holds all observations of each item, because a late feed can add or remove
    a change on any date. Each observation is tagged with its micro-batch, so a batch fetches only
    its own items and diffs their changelogs with and without the observations it added.
    """
    # In a stream, current_timestamp is constant within a micro-batch and stable across replays.
    batch_timestamp = F.unix_millis(F.current_timestamp())
    items = (
        normalize_feeds(feeds, lookups)
        .filter(F.isnotnull("match_key"))
        .withColumn("batch", batch_timestamp)
        .groupBy(*FEED_ITEM_KEY)
        .agg(
            F.collect_set(F.struct("feed_date", "in_stock", "batch")).alias("sightings")
        )
        .withColumn("batch", batch_timestamp)
    )
    prior_observations = F.filter(
        "sightings", lambda observation: observation["batch"] != F.col("batch")
    )
    changelogs = items.select(
        *FEED_ITEM_KEY,
        _detect_status_changes(prior_observations).alias("before"),
        _detect_status_changes(F.col("sightings")).alias("after"),
    )

    def with_withdrawn_flag(changes: Column, is_withdrawn: bool) -> Column:
        return F.transform(
            changes,
            lambda change: change.withField("is_withdrawn", F.lit(is_withdrawn)),
        )

    retractions = F.filter(
        "before",
        lambda change: ~F.array_contains("after.feed_date", change["feed_date"]),
    )
    updates = F.concat(
        with_withdrawn_flag(F.array_except("after", "before"), False),
        with_withdrawn_flag(retractions, True),
    )
    return changelogs.select(*FEED_ITEM_KEY, F.inline(updates))


def _detect_status_changes(observations: Column) -> Column:
    def deduplicate_by_date(ordered: Column) -> Column:
        # Keep each date's last row. In-stock rows sort last, so any one marks the date as in stock.
        return F.filter(
            ordered,
            lambda x, i: ~x["feed_date"].eqNullSafe(F.get(ordered, i + 1)["feed_date"]),
        )

    def build_change(current: Column, previous: Column) -> Column:
        entry = F.struct(
            current["feed_date"].alias("feed_date"),
            previous["feed_date"].alias("previous_date"),
            current["in_stock"].alias("in_stock"),
        )
        return F.when(current["in_stock"] != previous["in_stock"], entry)

    def find_changes(days: Column) -> Column:
        return F.array_compact(
            F.transform(days, lambda day, i: build_change(day, F.get(days, i - 1)))
        )

    return let(let(F.sort_array(observations), deduplicate_by_date), find_changes)
