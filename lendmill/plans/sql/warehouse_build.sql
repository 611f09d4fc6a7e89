WITH sizes (layer, table_name, row_count) AS (
    SELECT 'intermediate', 'dq_violations', count(*) FROM $dq_violations
    UNION ALL SELECT 'silver', 'customer_snapshot', count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'silver', 'dim_loan_account', count(*) FROM cdc_loan_status
    UNION ALL SELECT 'silver', 'dim_credit_card', count(credit_card_detail) FROM loan_details
    UNION ALL SELECT 'silver', 'dim_loan_personal', count(loan_personal_detail) FROM loan_details
    UNION ALL SELECT 'silver', 'dim_loan_home', count(loan_home_detail) FROM loan_details
    UNION ALL SELECT 'silver', 'dim_loan_auto', count(loan_auto_detail) FROM loan_details
    UNION ALL SELECT 'silver', 'fct_transactions', count(*) FROM bank_transactions
    UNION ALL SELECT 'silver', 'fct_repayment_events', count(*) FROM repayment_events
    UNION ALL SELECT 'silver', 'fct_nach_bounces', count(*) FROM nach_bounces
    UNION ALL SELECT 'gold', 'kpi_npa_by_persona', count(*) FROM $kpi_npa_by_persona
    UNION ALL SELECT 'gold', 'kpi_portfolio_default_rate', count(*) FROM $kpi_portfolio_default_rate
    UNION ALL SELECT 'gold', 'kpi_fraud_incidence', count(*) FROM $kpi_fraud_incidence
    UNION ALL SELECT 'gold', 'kpi_dq_violation_summary', count(*) FROM $kpi_dq_violation_summary
)
SELECT * FROM sizes
