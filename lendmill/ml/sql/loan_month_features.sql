SELECT * EXCLUDE (future_months_available) FROM $performing_loan_months WHERE future_months_available = 3
