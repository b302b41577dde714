"""Run configuration: the as-of timestamp, output folder and business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from typing import Any


@dataclass(frozen=True)
class DeliveryAddress:
    """Delivery address used on draft purchase orders."""

    company: str = "Main Branch"
    address_1: str = "1 Example Street"
    address_2: str = "Goods Inwards"
    city: str = "Example City"
    postal_code: str = "0000"
    country: str = "Example Country"


@dataclass(frozen=True)
class Settings:
    """Immutable job configuration. Override fields with ``dataclasses.replace``."""

    # Jobs never read the wall clock, so any date can be rerun. Defaults to the sample data's date.
    as_of: datetime = datetime(2024, 7, 1, 12)
    # Output root for reports, stored tables and models; None gives each job a new scratch folder.
    output_dir: str | None = None
    # The shop's time zone. UTC timestamps from the APIs are converted to it on load.
    zone: str = "UTC"
    # CSV header overrides, such as {"products": {"soh": "On Hand"}}.
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    # Whether a merged cell in a listing or sheet fills every row and column it spans.
    expand_spans: bool = False
    # Maximum number of files per streaming micro-batch.
    files_per_batch: int = 1000

    # Selling prices include tax; costs and wholesale prices do not.
    tax_factor: float = 1.15

    # Product name keywords that identify non-stock items.
    non_stock_words: tuple[str, ...] = (
        "Demo",
        "demo",
        "DEMO",
        "rental",
        "Rental",
        "RENTAL",
        "RENTL",
        "misc",
        "Misc",
        "MISC",
        "Shipping",
    )
    catch_all_code: str = "miscitem"
    packaging_brand: str = "Packaging"

    # Weights of the 0-30, 31-90 and 91-180 day sales buckets in the monthly sales rate.
    demand_weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    # Lookback window, in days, for the sales trend and the discount rate.
    trend_days: int = 178
    # Number of past 30-day periods used to train the demand forecast, each with a 180-day lookback.
    # Three periods span 270 days of history; use more for a slowly changing product range.
    forecast_replays: int = 3
    # Number of weekly reviews in the reorder rule backtest.
    backtest_weeks: int = 39

    # Sentinel duration, in days, of a special that marks a product as on clearance.
    clearance_days: int = 999
    # Fraction of markup retained in the first two clearance tiers; the third is cost times a factor.
    clearance_markups: tuple[float, float] = (0.66, 0.33)
    clearance_floor: float = 1.02
    clear_within_days: int = 90

    first_po_number: int = 100000
    delivery: DeliveryAddress = DeliveryAddress()
    receipt_days: int = 8

    main_branch_id: int = 5
    satellite_branch_id: int = 3
    satellite_branch: str = "Hillside Branch"
    satellite_freight: str = "Click & Collect - Hillside"
    # The satellite's share of a product's stock, and the offset that rounds ties in its favour.
    satellite_share: float = 0.25
    satellite_nudge: float = 0.1
    transfer_sales_days: int = 90

    # Days from purchase order arrival to customer delivery.
    handling_days: int = 3

    # Kit price as a fraction of its total component price.
    kit_price_factor: float = 0.99
    # Sentinel for days remaining when a component's price has no end date.
    open_ended_days: int = 1500

    own_shop: str = "own"
    # Fill values for missing listing and product page prices; None leaves them null.
    missing_listing_price: float | None = 99999.0
    missing_page_price: float | None = 0.0

    in_stock_message: str = "In stock with Supplier"
    enquire_message: str = "Please contact us to enquire"
    vendor_brand: str = "skavorin"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo:
            raise ValueError(
                "as_of is a time on the shop's clock and must not carry a zone"
            )

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from JSON overrides of the defaults; ``delivery`` is a nested object."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        return cls(
            **{**overrides, "delivery": DeliveryAddress(**values.get("delivery", {}))}
        )

    @property
    def today(self) -> date:
        """The run date, under which reports are stored."""
        return self.as_of.date()

    def days_ago(self, days: int) -> datetime:
        """Return the timestamp ``days`` 24-hour periods before ``as_of``."""
        return self.as_of - timedelta(days=days)


DEFAULTS = Settings()
