"""Flatten nested JSON point-of-sale receipts into typed line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillhouse.functions.parsing import parse_value
from tillhouse.sources.json_records import parse_json_objects

# Maps each target type to a regex of accepted source types, as reported by schema_of_variant.
_ACCEPTED_TYPE_PATTERNS = {
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
}


def explode_receipt_lines(receipts: DataFrame) -> DataFrame:
    """Explode each receipt's ``lines`` into one row per line item, with a 1-based ``line_no``.

    Duplicate receipts and receipts that are not valid JSON objects are dropped. Missing values and
    values of the wrong JSON type, such as quoted numbers, become null. Call this function and
    evaluate its result inside :func:`~tillhouse.sources.json_records.allow_duplicate_keys`.
    """
    records = parse_json_objects(receipts.distinct(), "record_json")
    headers = records.select(
        "receipt_id",
        _extract_typed_field("record", "sales_person_id", "bigint"),
        _extract_typed_field("record", "customer.customer_id", "bigint"),
        _extract_typed_field("record", "sales_date", "string"),
        _extract_typed_field("record", "transaction_number", "string"),
        F.try_variant_get("record", "$.lines", "array<variant>").alias("lines"),
    ).withColumn("sales_date", parse_value(F.col("sales_date"), TimestampNTZType()))
    return headers.select("*", F.posexplode("lines").alias("index", "line")).select(
        "receipt_id",
        (F.col("index") + 1).alias("line_no"),
        _extract_typed_field("line", "sales_id", "bigint"),
        "sales_person_id",
        "customer_id",
        _extract_typed_field("line", "product_id", "bigint"),
        _extract_typed_field("line", "quantity", "bigint"),
        _extract_typed_field("line", "discount", "double"),
        "sales_date",
        "transaction_number",
    )


def _extract_typed_field(column: str, path: str, data_type: str) -> Column:
    """Extract the value at ``path``, aliased to the last path segment.

    Returns null on a type mismatch, where Spark would otherwise coerce the value.
    """
    value = F.try_variant_get(column, f"$.{path}", "variant")
    is_accepted_type = F.schema_of_variant(value).rlike(
        _ACCEPTED_TYPE_PATTERNS[data_type]
    )
    return F.when(is_accepted_type, value.try_cast(data_type)).alias(
        path.rpartition(".")[2]
    )
