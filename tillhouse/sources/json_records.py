"""JSON record parsing and validation shared by all jobs that read JSON."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import default_settings


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which duplicate JSON keys resolve to their last value.

    Queries must be both built and executed inside the context.
    """
    return default_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_json_objects(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is exactly one JSON object, parsed into a variant ``record``.

    Spark's parser treats JSON nested 1,000 levels deep as malformed.
    """
    # The parser ignores anything after the first value. To reject trailing content, wrap the text
    # in an array followed by a sentinel: a hash of the text, which the text itself cannot forge.
    # The sentinel is parsed as the second element only if nothing else follows the object.
    sentinel = F.xxhash64(column)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), column, F.lit(","), sentinel, F.lit("]"))
    )
    return (
        df.filter(F.col(column).rlike(r"^[ \t\r\n]*\{"))
        # Exploding a one-element array stops Spark from inlining the parse into every later filter.
        .withColumn("record", F.explode(F.array(parsed_array)))
        .filter(F.try_variant_get("record", "$[1]", "bigint") == sentinel)
        .withColumn("record", F.try_variant_get("record", "$[0]", "variant"))
    )
