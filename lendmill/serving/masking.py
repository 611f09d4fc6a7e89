"""Dynamic masking of PAN and Aadhaar numbers for unauthorised readers, in temporary views and the catalog.

Stored values are unchanged, so masking does not protect against readers with direct access to the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.functions.columns import quote_identifier
from lendmill.operators.rescue import RESCUED

MASKED_VIEW = "customers_masked"
READER_GROUP = "pii_authorized"

# Maps each PII column to its masking function name and the SQL expression that masks `value`.
MASKS = {
    "pan_number": ("mask_pan", "'XXXXXX' || substr(value, 7, 4)"),
    "aadhaar_last4": ("mask_aadhaar", "'XXXX'"),
}


def register_masks(spark: SparkSession) -> None:
    """Create the SQL functions `mask_pan` and `mask_aadhaar`. Each masks unless its second argument is true."""
    for column in MASKS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {_build_mask_definition(column)}"
        )


def register_catalog_masks(
    spark: SparkSession, schema: str, readers: Sequence[str]
) -> None:
    """Create the masking functions in a catalog schema, along with a `READER_GROUP` view listing the `readers`."""
    for column in MASKS:
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {schema}.{_build_mask_definition(column)}"
        )
    # View definitions cannot be parameterized, so hex-encode the names to prevent SQL injection.
    member_literals = ", ".join(
        f"string(X'{reader.encode().hex()}')" for reader in readers
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.{READER_GROUP} AS SELECT array({member_literals})::ARRAY<STRING> AS members"
    )


def build_masked_query(query: str, columns: Sequence[str], schema: str) -> str:
    """Wrap `query` with the masking functions in `schema`. Rescued data may contain PII, so it is masked too."""

    def build_select_expr(column: str) -> str:
        if column in MASKS:
            return f"{schema}.{MASKS[column][0]}({column}, _authorised) AS {column}"
        return (
            f"if(_authorised, {column}, NULL) AS {column}"
            if column == RESCUED
            else quote_identifier(column)
        )

    membership_query = f"SELECT any(array_contains(members, current_user())) FROM {schema}.{READER_GROUP}"
    return f"SELECT {', '.join(map(build_select_expr, columns))} FROM (SELECT *, ({membership_query}) AS _authorised FROM ({query}))"


def register_masked_view(
    customers_df: DataFrame, authorised_users: Sequence[str] = ()
) -> DataFrame:
    """Create and return `MASKED_VIEW`. Its `authorised` column indicates whether the reader sees unmasked values."""
    spark = customers_df.sparkSession
    register_masks(spark)
    masked_columns = {
        column: F.call_function(function_name, column, "authorised")
        for column, (function_name, _) in MASKS.items()
    }
    masked_df = customers_df.withColumn(
        "authorised", F.current_user().isin(*authorised_users)
    ).withColumns(masked_columns)
    masked_df.createOrReplaceTempView(MASKED_VIEW)
    return spark.table(MASKED_VIEW)


def _build_mask_definition(column: str) -> str:
    function_name, mask_expr = MASKS[column]
    return (
        f"{function_name}(value STRING, authorised BOOLEAN DEFAULT false) RETURNS STRING "
        f"COMMENT 'The {column} as the reader may see it.' RETURN if(authorised, value, {mask_expr})"
    )
