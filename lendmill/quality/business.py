"""Six business rule checks: amounts, scores, instalments, disbursements, dates and days past due."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import explode_records, build_struct
from lendmill.functions.money import to_decimal_amount
from lendmill.marts.loans import get_latest_decisions
from lendmill.operators.joins import lookup_join
from lendmill.quality import policy
from lendmill.sources import entities
from lendmill.sources.staging import Staging

PAYOUT_TOLERANCE_PERCENT = 1


@dataclass(frozen=True, eq=False)
class CheckGroup:
    """Named `conditions` on the same `rows`. A check skips rows where a missing value makes its condition null."""

    rows: DataFrame
    conditions: Mapping[str, Column]

    def summary(self) -> DataFrame:
        """Return one row per `test` with its `checked_rows` and `failures` counts, computed in a single scan."""
        results = (
            build_struct(
                test=name,
                checked_rows=F.count(condition),
                failures=F.count_if(~condition),
            )
            for name, condition in self.conditions.items()
        )
        return self.rows.select(explode_records(results))

    def failing_rows(self) -> dict[str, DataFrame]:
        """Return the rows that fail each check, keyed by check name."""
        return {
            name: self.rows.filter(~condition)
            for name, condition in self.conditions.items()
        }


def build_business_checks(staging: Staging, as_of: datetime) -> list[CheckGroup]:
    """Build the checks for a run at `as_of`, grouped by input DataFrame."""
    approvals_df = get_latest_decisions(staging[entities.DECISIONS]).select(
        "application_id", "approved_amount"
    )
    disbursements_df = lookup_join(
        staging[entities.DISBURSEMENTS], approvals_df, ["application_id"], "inner"
    )
    disbursed = to_decimal_amount("disbursed_amount")
    approved = to_decimal_amount("approved_amount")
    is_within_tolerance = 100 * F.abs(
        disbursed - approved
    ) <= PAYOUT_TOLERANCE_PERCENT * F.abs(approved)
    return [
        CheckGroup(
            staging[entities.TRANSACTIONS],
            {
                "amount_not_negative": F.col("amount") >= 0,
                "not_future_dated": policy.is_not_future_dated(as_of),
            },
        ),
        CheckGroup(
            staging[entities.BUREAU_PULLS],
            {"score_in_range": policy.score_is_in_range()},
        ),
        CheckGroup(
            staging[entities.SCHEDULES], {"emi_positive": F.col("emi_amount") > 0}
        ),
        CheckGroup(
            staging[entities.REPAYMENTS],
            {"dpd_not_negative": F.col("dpd_at_event") >= 0},
        ),
        CheckGroup(
            disbursements_df, {"disbursed_matches_approved": is_within_tolerance}
        ),
    ]
