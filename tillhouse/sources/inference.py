"""Schema inference for schemaless JSON records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.sources.json_records import parse_json_objects, allow_duplicate_keys
from tillhouse.storage.scratch import checkpoint_eagerly, materialize

# Matches the next unquoted number with a fraction or exponent. Group 1 captures the preceding text.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9]++|[0-9]++(?![.eE]))*+)[0-9][0-9.eE+-]*+'
)
_FIRST_LEVELS, _FURTHER_LEVELS = 4, 32

# Emits the parent row with a null value (marking it as visited), plus one row per field or element.
_EXPAND_CHILDREN_SQL = """
    inline(concat(
        array(struct(keys, CAST(NULL AS variant) AS value, kind)),
        coalesce(
            transform(map_entries(try_variant_get(value, '$', 'map<string, variant>')),
                      field -> struct(array_append(keys, field.key) AS keys, field.value, kind)),
            transform(try_variant_get(value, '$', 'array<variant>'),
                      element -> struct(keys, element AS value, kind)),
            array())))"""

_VALUE_KIND_SQL = r"""
    CASE WHEN value IS NULL THEN kind
         WHEN try_variant_get(value, '$', 'map<string, variant>') IS NOT NULL THEN 'RECORD'
         WHEN try_variant_get(value, '$', 'array<variant>') IS NOT NULL THEN 'ARRAY'
         ELSE CASE schema_of_variant(value)
             WHEN 'BIGINT' THEN 'INTEGER'
             WHEN 'STRING' THEN if(string(value) RLIKE r'^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z',
                                   'TIMESTAMP', 'STRING')
             WHEN 'DECIMAL(1,1)' THEN 'FLOAT'
             WHEN 'BOOLEAN' THEN 'BOOLEAN'
             WHEN 'VOID' THEN 'NULL'
             ELSE 'NUMERIC' END
    END AS kind"""

_FIELD_TYPE_SQL = """
    CASE WHEN size(kinds) = 1 THEN kinds[0]
         WHEN size(kinds) > 1 AND forall(kinds, kind -> kind IN ('INTEGER', 'NUMERIC', 'FLOAT'))
             THEN if(array_contains(kinds, 'FLOAT'), 'FLOAT', 'NUMERIC')
         ELSE 'STRING'
    END"""


def infer_schema(records: DataFrame, column: str) -> DataFrame:
    """Infer ``field_path``, ``field_type`` and ``field_mode`` for all fields in valid JSON objects.

    A field is ``REPEATED`` if any of its values is an array. Its type is inferred from all values
    and array elements: numbers widen from ``INTEGER`` to ``NUMERIC`` (beyond 64 bits) to ``FLOAT``,
    and other mixed types fall back to ``STRING``. Only ``RECORD`` fields have children.

    Spark's built-in inference is not used because it infers a string for fields that are only
    sometimes arrays, and a timestamp for any date-like text.
    """
    with allow_duplicate_keys(records.sparkSession):
        field_kinds = _scan_field_kinds(records.select(F.col(column).alias("text")))
    fields = checkpoint_eagerly(
        field_kinds.selectExpr(
            "array_join(keys, '.') AS field_path",
            """transform(slice(keys, 2, size(keys)),
                         (key, at) -> array_join(slice(keys, 1, at + 1), '.')) AS ancestors""",
            "kind",
        )
        .groupBy("field_path")
        .agg(
            F.expr("min_by(ancestors, (size(ancestors), ancestors))").alias(
                "ancestors"
            ),
            F.expr(
                "collect_set(kind) FILTER (WHERE kind NOT IN ('ARRAY', 'NULL'))"
            ).alias("kinds"),
            F.expr("if(bool_or(kind = 'ARRAY'), 'REPEATED', 'NULLABLE')").alias(
                "field_mode"
            ),
        )
        .withColumn("field_type", F.expr(_FIELD_TYPE_SQL))
    )
    leaf_fields = fields.filter("field_type != 'RECORD'").selectExpr(
        "field_path AS ancestor"
    )
    field_ancestors = fields.select(
        "field_path", F.explode("ancestors").alias("ancestor")
    )
    leaf_descendants = field_ancestors.join(leaf_fields, "ancestor", "left_semi")
    return fields.join(leaf_descendants, "field_path", "left_anti").select(
        "field_path", "field_type", "field_mode"
    )


def _scan_field_kinds(json_df: DataFrame) -> DataFrame:
    """Return every value type (``kind``) observed at each field path (``keys``).

    Each pass flattens several nesting levels without a shuffle, then materializes the observed
    types and any deeper JSON, which is kept as ``text`` for the next pass. Nearly all records need
    only one pass.
    """
    # Replace float literals with 0.5, since parsing would make 1.0 and 1e2 look like integers.
    normalized_text = F.regexp_replace("text", _NEXT_FLOAT_PATTERN, r"$1\0.5").alias(
        "text"
    )
    pending = parse_json_objects(json_df, "text").select(
        F.array().cast("array<string>"), normalized_text
    )
    pass_results, levels = [], _FIRST_LEVELS
    while not pass_results or not pending.isEmpty():
        values = pending.toDF("keys", "text").select(
            "keys", F.parse_json("text").alias("value")
        )
        values = values.withColumn("kind", F.lit(None).cast("string"))
        for _ in range(levels):
            values = values.selectExpr(_EXPAND_CHILDREN_SQL).selectExpr(
                "keys", "value", _VALUE_KIND_SQL
            )
        nested_json_sql = (
            "if(kind IN ('RECORD', 'ARRAY'), to_json(value), NULL) AS text"
        )
        observed = materialize(
            values.selectExpr("keys", nested_json_sql, "kind").distinct()
        )
        pass_results.append(observed.filter("kind IS NOT NULL").drop("text"))
        pending = observed.filter("text IS NOT NULL").drop("kind")
        levels = _FURTHER_LEVELS
    return union_all(pass_results)
