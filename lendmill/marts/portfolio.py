"""Month-over-month loan portfolio metrics: default rates, roll rates, vintage curves and a default projection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.clock import month_start, calendar_months_between
from lendmill.functions.columns import coalesce_zero
from lendmill.functions.lending import DEFAULTED_STATUSES, is_defaulted
from lendmill.functions.money import rounded_ratio
from lendmill.marts.loans import LOAN_KEY, deduplicate_disbursements
from lendmill.operators.joins import union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import get_latest_per_key
from lendmill.runtime import create_local_dataframe, materialize
from lendmill.sources.entities import CHANGE_ORDER

UNKNOWN_STATUS = "UNKNOWN"


def count_monthly_transitions(
    changes: DataFrame,
    first_month: date,
    last_month: date,
    loans: DataFrame | None = None,
) -> DataFrame:
    """Count loans per `month_start` by previous (`from_status`) and current (`to_status`) month-end status.

    Statuses are forward-filled over months without events, but only after the loans have been aggregated.
    `is_new` flags loans with no earlier month-end status. If `loans` is given, only those loans are counted.
    """
    intervals = _build_status_intervals(changes, first_month, last_month)
    if loans is not None:
        intervals = intervals.join(loans, LOAN_KEY, "semi")
    month = F.col("month")
    is_interval_start = month == F.col("begins")
    return (
        intervals.groupBy("begins", "ends", "is_first", "previous_status", "status")
        .count()
        .withColumn("month", F.explode(F.sequence("begins", "ends")))
        .filter(month >= 0)
        .groupBy(
            F.add_months(F.lit(first_month), month).alias("month_start"),
            (F.col("is_first") & is_interval_start).alias("is_new"),
            F.when(is_interval_start, F.col("previous_status"))
            .otherwise(F.col("status"))
            .alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.sum("count").alias("loan_count"))
    )


def _build_status_intervals(
    changes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build each loan's month-end status intervals, expressed as month offsets from `first_month`.

    Events are first deduplicated to one per loan and month, so the number of months bounds the size of
    each window partition. All events before `first_month` are assigned to month -1.
    """
    first = F.lit(first_month)
    last = F.lit(last_month)
    in_period = changes.filter(
        F.col("commit_timestamp") < F.add_months(last, 1).cast("timestamp_ntz")
    )
    with_offsets = in_period.withColumn(
        "begins",
        F.greatest(
            calendar_months_between(first, F.to_date("commit_timestamp")), F.lit(-1)
        ),
    )
    month_ends = get_latest_per_key(
        WindowKey.measure(LOAN_KEY, changes).cluster(with_offsets),
        [*LOAN_KEY, "begins"],
        CHANGE_ORDER,
    )
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("begins")
    return month_ends.select(
        *LOAN_KEY,
        "begins",
        F.coalesce(
            F.lead("begins").over(loan_window) - 1, calendar_months_between(first, last)
        ).alias("ends"),
        F.lag("begins").over(loan_window).isNull().alias("is_first"),
        F.lag("after_loan_status").over(loan_window).alias("previous_status"),
        F.col("after_loan_status").alias("status"),
    )


def monthly_default_rate(
    changes: DataFrame, terms: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute total defaults, new defaults and the default rate per month for loans with a known type."""

    def count_loans_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("loan_count"))))

    transitions = count_monthly_transitions(
        changes, first_month, last_month, terms.filter("loan_type IS NOT NULL")
    )
    first = F.lit(first_month)
    last = F.lit(last_month)
    offsets = changes.sparkSession.tvf.explode(
        F.sequence(F.lit(0), calendar_months_between(first, last))
    )
    calendar = offsets.select(F.add_months(first, F.col("col")).alias("month_start"))
    return (
        union_all([transitions, calendar])
        .groupBy("month_start")
        .agg(
            coalesce_zero(F.sum("loan_count")).alias("total_loans"),
            count_loans_if(is_defaulted("to_status")).alias("defaulted_loans"),
            count_loans_if(
                is_defaulted("to_status") & ~is_defaulted("from_status")
            ).alias("newly_defaulted_loans"),
        )
        .withColumn("default_rate", rounded_ratio("defaulted_loans", "total_loans", 4))
    )


def roll_rates(changes: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Compute the share of loans in each `from_status` that rolled to each `to_status`, per month after the first."""
    transitions = _filter_month_end_transitions(
        count_monthly_transitions(changes, first_month, last_month), first_month
    )
    return transitions.withColumn(
        "roll_rate", _share_of_loans("month_start", "from_status")
    )


def default_projection(
    changes: DataFrame, first_month: date, last_month: date, horizon_months: int = 12
) -> DataFrame:
    """Project the probability of default within 1 to `horizon_months` months, by loan status at the last month end.

    The observed monthly transitions are modelled as a Markov chain. Defaulted statuses and statuses with
    no observed outgoing transitions are absorbing states.
    """
    transitions = materialize(
        count_monthly_transitions(
            changes.fillna(UNKNOWN_STATUS, "after_loan_status"), first_month, last_month
        )
    )
    transition_matrix = materialize(
        _filter_month_end_transitions(transitions, first_month)
        .filter(~is_defaulted("from_status"))
        .groupBy("from_status", F.col("to_status").alias("loan_status"))
        .agg(F.sum("loan_count").alias("loan_count"))
        .withColumn("share", _share_of_loans("from_status"))
    )
    portfolio = (
        transitions.filter(F.col("month_start") == F.lit(last_month))
        .groupBy(F.col("to_status").alias("loan_status"))
        .agg(F.sum("loan_count").alias("loan_count"))
        .withColumn(
            "horizon_months", F.explode(F.sequence(F.lit(0), F.lit(horizon_months)))
        )
    )
    cumulative_probability = F.sum("chance").over(
        Window.partitionBy("loan_status").orderBy("horizon_months")
    )
    return (
        portfolio.join(
            _first_default_probabilities(transition_matrix, horizon_months),
            ["loan_status", "horizon_months"],
            "left",
        )
        .withColumn(
            "default_probability",
            F.least(coalesce_zero(cumulative_probability), F.lit(1.0)),
        )
        .withColumn(
            "expected_defaults", F.col("loan_count") * F.col("default_probability")
        )
        .filter("horizon_months > 0")
        .drop("chance")
    )


def _first_default_probabilities(
    transition_matrix: DataFrame, max_months: int
) -> DataFrame:
    """Compute each status's probability of first default after exactly `horizon_months`, up to `max_months`."""
    defaulted_states = create_local_dataframe(
        transition_matrix.sparkSession,
        [
            {"loan_status": status, "horizon_months": 0, "chance": 1.0}
            for status in DEFAULTED_STATUSES
        ],
        "loan_status string, horizon_months int, chance double",
    )
    next_horizon = (F.col("horizon_months") + 1).alias("horizon_months")
    total_probability = F.sum(F.col("share") * F.col("chance"))
    probabilities = defaulted_states
    for _ in range(max_months):
        grouped_transitions = probabilities.join(
            transition_matrix, "loan_status"
        ).groupBy("from_status", next_horizon)
        probabilities = defaulted_states.union(
            grouped_transitions.agg(total_probability)
        )
    return probabilities


def _filter_month_end_transitions(
    transitions: DataFrame, first_month: date
) -> DataFrame:
    return transitions.filter(
        ~F.col("is_new") & (F.col("month_start") > F.lit(first_month))
    ).drop("is_new")


def _share_of_loans(*partition_columns: str) -> Column:
    return F.col("loan_count") / F.sum("loan_count").over(
        Window.partitionBy(*partition_columns)
    )


def vintage_default_curves(
    disbursements: DataFrame, changes: DataFrame, last_month: date
) -> DataFrame:
    """Compute the cumulative share of loans that have ever defaulted, by disbursement month and months on book."""
    first_defaults = (
        changes.filter(F.col("after_loan_status").isin(*DEFAULTED_STATUSES))
        .groupBy(*LOAN_KEY)
        .agg(F.to_date(F.min("commit_timestamp")).alias("defaulted_on"))
    )
    months_on_book = F.sequence(
        F.lit(0), calendar_months_between("cohort_month", F.lit(last_month))
    )
    defaulted_count = F.when(
        F.col("age_at_default") <= F.col("months_on_book"), F.col("count")
    ).otherwise(0)
    return (
        deduplicate_disbursements(disbursements)
        .select(*LOAN_KEY, month_start("disbursement_date").alias("cohort_month"))
        .filter(F.col("cohort_month") <= F.lit(last_month))
        .join(first_defaults, LOAN_KEY, "left")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "defaulted_on").alias(
                "age_at_default"
            ),
        )
        .count()
        .withColumn("months_on_book", F.explode(months_on_book))
        .groupBy("cohort_month", "months_on_book")
        .agg(
            F.sum("count").alias("cohort_loans"),
            F.sum(defaulted_count).alias("defaulted_loans"),
        )
        .withColumn(
            "cumulative_default_rate", F.col("defaulted_loans") / F.col("cohort_loans")
        )
    )
