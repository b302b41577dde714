"""Read paginated JSON records landed by a crawler of the order and product services."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockwright.sources.schemas import SCHEMAS

# Service field names are the camelCase form of our column names, except for these overrides.
SERVICE_FIELD_NAMES = {
    "sales_orders": {
        "order_id": "id",
        "order_ref": "reference",
        "created_at": "createdDate",
        "delivery_eta": "estimatedDeliveryDate",
        "dispatched_at": "dispatchedDate",
        "line_items.line_id": "id",
        "line_items.item_name": "name",
    },
    "purchase_orders": {
        "po_id": "id",
        "po_ref": "reference",
        "arrival_eta": "estimatedArrivalDate",
        "received_at": "fullyReceivedDate",
        "line_items.item_name": "name",
    },
    "product_options": {
        "product_id": "id",
        "product_name": "name",
        "sku_options": "productOptions",
        "sku_options.option_id": "id",
    },
    "branch_stock": {},
    "kits": {
        "kit_id": "id",
        "product.product_id": "id",
        "product.kit_name": "name",
        "product.components.component_id": "id",
        "product.components.item_name": "name",
    },
}
# ISO 8601, with optional fractional seconds and an optional UTC designator.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"


def build_service_schema(table: str) -> StructType:
    """Return the table's schema with the service's field names."""
    return _rename_fields(
        StructType.fromDDL(SCHEMAS[table]), SERVICE_FIELD_NAMES[table]
    )


def read_pages(
    spark: SparkSession,
    path: str,
    table: str,
    time_zone: str = "UTC",
    one_per_line: bool = False,
) -> DataFrame:
    """Read the records of all pages into the named table's schema, including nested arrays.

    A page is a JSON array, one per file, or one per line with ``one_per_line``. Timestamps are
    converted from UTC to the shop's ``time_zone``. A malformed page fails the job, because its
    records would otherwise appear to have been deleted.
    """
    records = (
        spark.read.schema(build_service_schema(table))
        .options(
            multiLine=not one_per_line, mode="FAILFAST", timestampNTZFormat=TIME_FORMAT
        )
        .json(path)
    )
    return records.select(extract_table_columns(F.struct("*"), table, time_zone))


def extract_table_columns(record: Column, table: str, time_zone: str) -> list[Column]:
    """Map a service-schema struct to the table's columns, with timestamps in ``time_zone``."""

    def to_table_column(service_field_name: str, field: StructField) -> Column:
        value = record[service_field_name].cast(field.dataType)
        if isinstance(field.dataType, TimestampNTZType):
            value = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), value)
        return value.alias(field.name)

    return list(
        map(
            to_table_column,
            build_service_schema(table).names,
            StructType.fromDDL(SCHEMAS[table]),
        )
    )


def _rename_fields(
    data_type: DataType, overrides: Mapping[str, str], prefix: str = ""
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType, overrides, prefix))
    if not isinstance(data_type, StructType):
        return data_type
    renamed = StructType()
    for field in data_type:
        first, *rest = field.name.split("_")
        name = overrides.get(prefix + field.name, first + "".join(map(str.title, rest)))
        renamed.add(
            name, _rename_fields(field.dataType, overrides, f"{prefix}{field.name}.")
        )
    return renamed
