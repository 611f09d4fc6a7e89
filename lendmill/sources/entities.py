"""Schemas and landing locations of the 17 entities delivered by the lender's source systems."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class Entity:
    """Schema and landing configuration of a source entity.

    `columns` is the declared schema, with the record ID column first.
    `sent_as_text` lists the columns that arrive as free text but are declared with another type.
    `recorded_at` names the column holding the time a record was entered in the lender's systems.
    """

    name: str
    columns: str
    sent_as_text: tuple[str, ...] = ()
    recorded_at: str = "created_at"
    folder: str | None = None
    file_pattern: str = "*.parquet"
    alias: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.columns.split(","))

    @property
    def text_types(self) -> dict[str, str]:
        """The declared types of the columns that arrive as text."""
        return {name: self.types[name] for name in self.sent_as_text}

    @property
    def id_column(self) -> str:
        return next(iter(self.types))

    @property
    def landed_types(self) -> dict[str, str]:
        """The column types in the landing files."""
        return self.types | dict.fromkeys(self.sent_as_text, "string")

    @property
    def landing_folder(self) -> str:
        return self.folder or self.name

    @property
    def staged_name(self) -> str:
        """The entity's name in staging and downstream layers."""
        return self.alias or self.name

    @property
    def view_name(self) -> str:
        return f"stg_{self.staged_name}"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_CDC_ENVELOPE_DDL = """
    cdc_event_id string, __change_type string, __commit_timestamp timestamp_ntz, __source_table string,
    __sequence_number bigint"""

_CREDIT_RECORD_DDL = """
    total_active_loans int, total_active_credit_cards int, total_outstanding_amount double,
    total_overdue_amount double, hard_pull_count_last_30d int, hard_pull_count_last_60d int,
    hard_pull_count_last_90d int, months_since_last_default int, max_dpd_last_12m int, max_dpd_ever int,
    written_off_accounts int, settled_accounts int"""

CUSTOMERS = Entity(
    "customers",
    """customer_id string, full_name string, date_of_birth date, gender string, pan_number string,
    aadhaar_last4 string, mobile_number string, email string, address_line1 string, address_line2 string,
    city string, state string, pin_code string, home_branch_ifsc string, bank_account_number string,
    bank_account_type string, persona string, employment_type string, employer_name string, monthly_income double,
    customer_segment string, kyc_status string, kyc_verified_date date, is_active boolean, customer_since_date date,
    lifecycle_status string, dormant_since_date date, created_at timestamp_ntz, updated_at timestamp_ntz""",
    recorded_at="updated_at",
    file_pattern="customers_*[0-9].parquet",
)

KYC_PROFILES = Entity(
    "kyc_profiles",
    """customer_id string, pan_verified boolean, aadhaar_verified boolean, address_proof_type string,
    address_proof_verified boolean, income_proof_type string, income_proof_verified boolean,
    video_kyc_completed boolean, video_kyc_date date, video_kyc_agent_id string,
    is_politically_exposed_person boolean, is_high_risk_customer boolean, risk_category string,
    annual_income_declared double, kyc_initiated_date date, kyc_completed_date date, kyc_expiry_date date,
    created_at timestamp_ntz""",
    folder="customers",
    file_pattern="*_kyc.parquet",
)

CREDIT_PROFILES = Entity(
    "credit_profiles",
    f"""customer_id string, cibil_score int, is_new_to_credit boolean, cibil_last_updated date, {_CREDIT_RECORD_DDL},
    existing_emi_total double, foir_current double, created_at timestamp_ntz, updated_at timestamp_ntz""",
    folder="customers",
    file_pattern="*_credit.parquet",
)

CUSTOMER_CHANGES = Entity(
    "cdc_customer_updates",
    f"""{_CDC_ENVELOPE_DDL}, customer_id string, changed_fields string,
    before_employment_type string, before_monthly_income double, before_employer_name string, before_city string,
    before_kyc_status string, before_customer_segment string,
    after_employment_type string, after_monthly_income double, after_employer_name string, after_city string,
    after_kyc_status string, after_customer_segment string,
    change_reason string, triggered_by string, file_batch_timestamp timestamp_ntz""",
    recorded_at="file_batch_timestamp",
    folder="cdc/customer_updates",
)

APPLICATIONS = Entity(
    "loan_applications",
    """application_id string, customer_id string, co_applicant_id string, loan_type string, product_code string,
    applied_amount double, applied_tenure_months int, purpose string, application_channel string,
    application_date date, application_timestamp timestamp_ntz, status string, declared_monthly_income double,
    existing_emi_obligations double, foir_at_application double, property_city string, property_type string,
    vehicle_category string, vehicle_make string, vehicle_model string, is_new_vehicle boolean,
    rejection_reason string, processing_fee_waived boolean, referral_code string, created_at timestamp_ntz,
    updated_at timestamp_ntz""",
    sent_as_text=("applied_amount", "applied_tenure_months"),
)

BUREAU_PULLS = Entity(
    "bureau_pulls",
    f"""bureau_pull_id string, customer_id string, application_id string, pull_type string,
    pull_timestamp timestamp_ntz, pull_date date, bureau_name string, cibil_score int, is_new_to_credit boolean,
    {_CREDIT_RECORD_DDL}, report_date date, created_at timestamp_ntz""",
    sent_as_text=(
        "cibil_score",
        "is_new_to_credit",
        "total_overdue_amount",
        "months_since_last_default",
        "report_date",
    ),
)

DECISIONS = Entity(
    "underwriting_decisions",
    """decision_id string, application_id string, customer_id string, decision string,
    decision_timestamp timestamp_ntz, decision_date date, approved_amount double, approved_tenure_months int,
    interest_rate_annual double, emi_amount double, processing_fee double, processing_fee_gst double,
    loan_insurance_amount double, cibil_score_at_decision int, foir_after_approval double, ltv_ratio double,
    rejection_reason_codes string, decision_model_version string, underwriter_id string, created_at timestamp_ntz""",
)

DISBURSEMENTS = Entity(
    "disbursements",
    """disbursement_id string, application_id string, loan_account_id string, customer_id string,
    disbursement_date date, disbursement_timestamp timestamp_ntz, disbursed_amount double, disbursement_mode string,
    beneficiary_account string, beneficiary_ifsc string, utr_number string, emi_start_date date,
    loan_maturity_date date, first_emi_amount double, nach_registration_status string, nach_bank_account string,
    nach_registration_date date, created_at timestamp_ntz""",
)

PERSONAL_LOANS = Entity(
    "loan_personal_detail",
    """loan_account_id string, purpose string, collateral_type string, insurance_opted boolean,
    insurance_premium double, prepayment_penalty_rate double, foreclosure_charges_pct double,
    lock_in_period_months int, created_at timestamp_ntz""",
)

HOME_LOANS = Entity(
    "loan_home_detail",
    """loan_account_id string, property_type string, property_address string, property_city string,
    property_state string, property_pin_code string, property_value double, ltv_ratio double,
    construction_stage string, builder_name string, expected_possession_date date, is_rera_approved boolean,
    co_applicant_relation string, co_applicant_income double, base_rate_type string, spread_over_base double,
    current_effective_rate double, rate_reset_date date, insurance_opted boolean, insurance_premium double,
    created_at timestamp_ntz""",
)

AUTO_LOANS = Entity(
    "loan_auto_detail",
    """loan_account_id string, vehicle_category string, vehicle_make string, vehicle_model string,
    manufacturing_year int, is_new_vehicle boolean, ex_showroom_price double, on_road_price double,
    down_payment_amount double, ltv_ratio double, chassis_number string, engine_number string,
    registration_number string, hypothecation_noted_in_rc boolean, dealer_code string, dealer_name string,
    dealer_city string, insurance_policy_number string, insurance_provider string, insurance_expiry_date date,
    current_market_value double, depreciation_rate_annual double, created_at timestamp_ntz""",
    sent_as_text=("manufacturing_year",),
)

CREDIT_CARDS = Entity(
    "credit_card_detail",
    """card_account_id string, customer_id string, card_type string, card_network string, card_number_masked string,
    card_status string, credit_limit double, available_credit double, current_outstanding double,
    current_cycle_balance double, next_cycle_balance double, statement_day int, payment_due_day int,
    last_statement_balance double, last_statement_date date, min_amount_due double, total_amount_due double,
    last_payment_date date, last_payment_amount double, payment_behavior string, utilization_ratio double,
    reward_points int, is_overlimit boolean, overlimit_count_lifetime int, revolving_balance double,
    card_issue_date date, card_expiry_date date, international_enabled boolean, contactless_enabled boolean,
    revolving_apr double, updated_at timestamp_ntz, created_at timestamp_ntz""",
)

SCHEDULES = Entity(
    "repayment_schedules",
    """schedule_id string, loan_account_id string, customer_id string, installment_number int, due_date date,
    opening_principal double, emi_amount double, principal_component double, interest_component double,
    closing_principal double, cumulative_principal_paid double, cumulative_interest_paid double, is_paid boolean,
    paid_date date, paid_amount double, created_at timestamp_ntz""",
)

REPAYMENTS = Entity(
    "repayment_events",
    """repayment_event_id string, loan_account_id string, schedule_id string, customer_id string,
    installment_number int, due_date date, amount_due double, payment_date date, amount_paid double,
    shortfall double, is_partial boolean, is_missed boolean, is_on_time boolean, within_grace_period boolean,
    days_late int, payment_mode string, payment_reference string, nach_presented boolean, nach_return_reason string,
    grace_period_used boolean, penalty_charged double, penal_interest_rate double, dpd_at_event int,
    loan_status_at_event string, consecutive_missed_at_event int, salary_credited_this_month boolean,
    created_at timestamp_ntz""",
)

BOUNCES = Entity(
    "nach_bounces",
    """bounce_id string, loan_account_id string, repayment_event_id string, customer_id string, nach_debit_date date,
    nach_debit_timestamp timestamp_ntz, amount_attempted double, return_date date, return_reason string,
    return_code string, bank_charges_applied double, gst_on_charges double, customer_notified_sms boolean,
    customer_notified_email boolean, retry_attempted boolean, retry_date date, retry_outcome string,
    consecutive_bounce_count int, is_first_bounce boolean, account_balance_at_debit double,
    shortfall_at_bounce double, is_severe_bounce boolean, created_at timestamp_ntz""",
)

LOAN_CHANGES = Entity(
    "cdc_loan_status",
    f"""{_CDC_ENVELOPE_DDL}, loan_account_id string, customer_id string,
    before_loan_status string, before_current_dpd int, before_outstanding_total double,
    before_consecutive_missed int, before_updated_at timestamp_ntz,
    after_loan_status string, after_current_dpd int, after_outstanding_total double,
    after_consecutive_missed int, after_updated_at timestamp_ntz,
    change_reason string, triggered_by string, is_npa_trigger boolean, is_month_end_batch boolean,
    file_batch_id string, file_batch_timestamp timestamp_ntz""",
    recorded_at="file_batch_timestamp",
    folder="cdc/loan_status",
)

TRANSACTIONS = Entity(
    "bank_transactions",
    """transaction_id string, customer_id string, account_id string, loan_account_id string, transaction_type string,
    transaction_mode string, amount double, currency string, transaction_date date,
    transaction_timestamp timestamp_ntz, value_date date, merchant_id string, merchant_name string,
    merchant_category_code string, merchant_category string, merchant_city string, merchant_state string,
    channel string, device_id string, device_type string, customer_city_at_txn string, distance_from_home_km double,
    account_balance_before double, account_balance_after double, upi_vpa string, beneficiary_account string,
    beneficiary_ifsc string, beneficiary_name string, is_reversal boolean, original_txn_id string,
    is_international boolean, is_fraud boolean, fraud_type string, fraud_scenario_id string,
    created_at timestamp_ntz""",
    alias="transactions",
)

ENTITIES = (
    CUSTOMERS,
    KYC_PROFILES,
    CREDIT_PROFILES,
    CUSTOMER_CHANGES,
    APPLICATIONS,
    BUREAU_PULLS,
    DECISIONS,
    DISBURSEMENTS,
    PERSONAL_LOANS,
    HOME_LOANS,
    AUTO_LOANS,
    CREDIT_CARDS,
    SCHEDULES,
    REPAYMENTS,
    BOUNCES,
    LOAN_CHANGES,
    TRANSACTIONS,
)

ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
ENTITIES_WITH_TEXT = tuple(entity for entity in ENTITIES if entity.sent_as_text)

# Columns that order the events for each key in both CDC feeds, as named in the staging views.
CHANGE_ORDER = ("commit_timestamp", "sequence_number", "cdc_event_id")
