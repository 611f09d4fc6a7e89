SELECT
    loan_account_id, customer_id, loan_status, current_dpd, dpd_category, outstanding_total, interest_rate,
    tenure_months, emi_amount, disbursement_date, maturity_date, vehicle_category, vehicle_make, vehicle_model,
    manufacturing_year, is_new_vehicle, ex_showroom_price, on_road_price, down_payment_amount, ltv_ratio,
    current_market_value, depreciation_rate_annual, outstanding_total > current_market_value AS is_negative_equity
FROM $typed_auto_loans AS vehicles LEFT JOIN $current_loans AS loans USING (loan_account_id)
