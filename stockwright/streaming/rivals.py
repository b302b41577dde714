"""A live table of the prices on competitor product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from stockwright.operators.offers import extract_page_price
from stockwright.sources.stored import StoredTable
from stockwright.streaming.live import LiveTable, build_merge_writer

PRICE_SCHEMA = """
    url string, sightings bigint, latest_price double, latest_at timestamp_ntz,
    previous_price double, lowest_price double"""


def competitor_prices(downloads: DataFrame, folder: str) -> LiveTable:
    """Track each page's observation count and its latest, previous and lowest price.

    Spark's state store holds a page's count, lowest price and two latest observations, which is
    enough to handle late data. The query never reads the table back.
    """
    table = StoredTable(downloads.sparkSession, folder, PRICE_SCHEMA, ("url",))
    pages = downloads.filter(F.col("kind") == "product")
    # Unlike a filter, explode drops the pages without a price while parsing each page only once.
    observations = pages.withColumn(
        "price", F.explode(F.array_compact(F.array(extract_page_price("body"))))
    )
    observation = F.struct("fetched_at", "download_id", "price")
    # This is Spark's only aggregate that retains just the top k values.
    latest_two = InternalFunction.collect_top_k(observation, 2, False)
    prices = observations.groupBy("url").agg(
        F.count("*").alias("sightings"),
        latest_two[0]["price"].alias("latest_price"),
        latest_two[0]["fetched_at"].alias("latest_at"),
        F.get(latest_two, 1)["price"].alias("previous_price"),
        F.min("price").alias("lowest_price"),
    )
    return LiveTable(table.read, [build_merge_writer(table, prices, table.upsert)])
