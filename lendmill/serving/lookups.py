"""Five SQL table functions over the published tables.

They are plain SQL, which Spark inlines. For a single ID, the filter is pushed down to the Parquet scan. A
`LATERAL` call on a column of IDs is planned as a single equi-join rather than a per-row lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.marts.customers import with_persona
from lendmill.operators.skew import WindowKey
from lendmill.operators.snapshot import get_current_versions
from lendmill.sources.warehouse import GOLD, SILVER, Warehouse


@dataclass(frozen=True)
class TableFunction:
    """SQL table function over the views in `reads`. `definition` is the DDL after `CREATE FUNCTION <name>`."""

    name: str
    reads: tuple[str, ...]
    definition: str

    def register(self, *dfs: DataFrame) -> None:
        """Register `dfs` as the temporary views named in `reads`, in order, and create the temporary function."""
        for view, df in zip(self.reads, dfs, strict=True):
            df.createOrReplaceTempView(view)
        dfs[0].sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name} {self.definition}"
        )

    def store(self, warehouse: Warehouse) -> None:
        """Create a persistent function in the warehouse catalog's gold schema, reading from that schema's views."""
        definition = self.definition
        for view in self.reads:
            definition = definition.replace(
                f"FROM {view}", f"FROM {warehouse.catalog_name(GOLD, view)}"
            )
        warehouse.spark.sql(
            f"CREATE OR REPLACE FUNCTION {warehouse.catalog_name(GOLD, self.name)} {definition}"
        )

    def call(self, spark: SparkSession, *arguments: str | None) -> DataFrame:
        placeholders = ", ".join("?" * len(arguments))
        return spark.sql(
            f"SELECT * FROM {self.name}({placeholders})", args=list(arguments)
        )

    def call_for_each(self, df: DataFrame, column: str) -> DataFrame:
        """Call the function for each distinct value of `column`, prepending that value as the `argument` column."""
        values_df = df.select(F.col(column).alias("argument"))
        if WindowKey.measure(["argument"], values_df).is_skewed:
            # A hot key may be just as skewed in the results. AQE can split it only if the join has its own shuffle.
            values_df = values_df.withColumn("_hash", F.xxhash64("argument"))
        arguments_df = values_df.distinct().select("argument")
        return df.sparkSession.sql(
            f"SELECT * FROM {{ids}}, LATERAL {self.name}(argument)", ids=arguments_df
        )


LOAN_RISK_SCORE = TableFunction(
    "get_loan_risk_score",
    ("delinquency_risk_scores",),
    """(loan_id STRING COMMENT 'The loan_account_id to look up.')
    RETURNS TABLE (loan_account_id STRING, escalation_probability DOUBLE, loan_status_at_event STRING, dpd_at_event INT)
    COMMENT 'The published chance that a performing loan turns seriously delinquent within three instalments.'
    RETURN SELECT loan_account_id, escalation_probability, loan_status_at_event, dpd_at_event
        FROM delinquency_risk_scores WHERE loan_account_id = loan_id""",
)

LOAN_RISK_FACTORS = TableFunction(
    "get_loan_risk_factors",
    ("current_loans_with_persona",),
    """(loan_id STRING COMMENT 'The loan_account_id to look up.')
    RETURNS TABLE (
        loan_type STRING, persona STRING, cibil_score_at_decision INT, consecutive_missed INT, current_dpd INT,
        dpd_category STRING
    )
    COMMENT 'What lies behind the risk of a loan today: its product, its borrower and its arrears.'
    RETURN SELECT loan_type, persona, cibil_score_at_decision, consecutive_missed, current_dpd, dpd_category
        FROM current_loans_with_persona WHERE loan_account_id = loan_id""",
)

FRAUD_SCORE = TableFunction(
    "get_fraud_score",
    ("fraud_predictions",),
    """(txn_id STRING COMMENT 'The transaction_id to look up.')
    RETURNS TABLE (
        transaction_id STRING, amount DOUBLE, fraud_probability DOUBLE, fraud_flag_predicted BOOLEAN, is_fraud BOOLEAN
    )
    COMMENT 'The published fraud score of a recent transaction, next to its label; one row for each booking of the id.'
    RETURN SELECT transaction_id, amount, fraud_probability, fraud_flag_predicted, is_fraud
        FROM fraud_predictions WHERE transaction_id = txn_id""",
)

# If a loan type or fraud type is itself named 'ALL', the grand total row is the one with the larger count.
PORTFOLIO_SUMMARY = TableFunction(
    "get_portfolio_summary",
    ("kpi_portfolio_default_rate", "kpi_fraud_incidence", "kpi_npa_by_persona"),
    """() RETURNS TABLE (metric STRING, value STRING)
    COMMENT 'The health of the whole portfolio: default rate, fraud incidence, and non-performing share per persona.'
    RETURN SELECT 'overall_default_rate', string(max_by(default_rate, total_loans))
        FROM kpi_portfolio_default_rate WHERE loan_type = 'ALL'
        UNION ALL
        SELECT 'overall_fraud_incidence_rate', string(max_by(fraud_incidence_rate, fraud_transactions))
        FROM kpi_fraud_incidence WHERE fraud_type = 'ALL'
        UNION ALL
        SELECT 'npa_rate_' || persona, string(npa_rate) FROM kpi_npa_by_persona""",
)

DQ_SUMMARY = TableFunction(
    "get_dq_summary",
    ("kpi_dq_violation_summary",),
    """() RETURNS TABLE (violation_type STRING, violation_count BIGINT, pct_of_all_violations DOUBLE)
    COMMENT 'Which data quality rules the last build found broken, the most frequent first.'
    RETURN SELECT * EXCEPT (source_table) FROM kpi_dq_violation_summary ORDER BY violation_count DESC""",
)

FUNCTIONS = {
    function.name: function
    for function in (
        LOAN_RISK_SCORE,
        LOAN_RISK_FACTORS,
        FRAUD_SCORE,
        PORTFOLIO_SUMMARY,
        DQ_SUMMARY,
    )
}


def register_in_catalog(warehouse: Warehouse, *functions: TableFunction) -> None:
    """Register `functions` in the catalog if the warehouse is mirrored there. Their input tables must be exposed.

    The functions persist across sessions and read through catalog views, so they pick up data published later.
    Spark does not support schema-qualified table function calls, so callers must run `USE gold` first.
    """
    if warehouse.catalog_schema(GOLD) is None:
        return
    for function in functions:
        if function is LOAN_RISK_FACTORS:
            warehouse.spark.sql(
                f"""CREATE OR REPLACE VIEW {warehouse.catalog_name(GOLD, *function.reads)} AS
                SELECT loans.*, customers.persona
                FROM {warehouse.catalog_name(SILVER, "dim_loan_account")} AS loans
                LEFT JOIN {warehouse.catalog_name(SILVER, "customer_snapshot")} AS customers
                    ON loans.customer_id = customers.customer_id AND customers.valid_to IS NULL
                WHERE loans.is_current"""
            )
        function.store(warehouse)


def register_session_functions(warehouse: Warehouse, *functions: TableFunction) -> None:
    """Register `functions` (default: all five) as temporary functions over the warehouse's current table versions."""
    for function in functions or FUNCTIONS.values():
        if function is LOAN_RISK_FACTORS:
            current_loans_df = warehouse.read(SILVER, "dim_loan_account").filter(
                "is_current"
            )
            function.register(
                with_persona(
                    current_loans_df,
                    get_current_versions(warehouse.read(SILVER, "customer_snapshot")),
                )
            )
        else:
            function.register(*(warehouse.read(GOLD, view) for view in function.reads))
