-- The loan feed with whether each row breaks the state machine.
SELECT
    *,
    before_loan_status IS NOT NULL AND NOT coalesce(before_loan_status || ' > ' || after_loan_status IN (
        'ACTIVE > ACTIVE', 'ACTIVE > CURRENT',
        'CURRENT > CURRENT', 'CURRENT > 30_DPD',
        '30_DPD > CURRENT', '30_DPD > 30_DPD', '30_DPD > 60_DPD',
        '60_DPD > CURRENT', '60_DPD > 30_DPD', '60_DPD > 60_DPD', '60_DPD > 90_DPD',
        '90_DPD > CURRENT', '90_DPD > 60_DPD', '90_DPD > 90_DPD', '90_DPD > DEFAULT', '90_DPD > NPA',
        'DEFAULT > DEFAULT', 'DEFAULT > SETTLED', 'DEFAULT > WRITTEN_OFF', 'DEFAULT > NPA',
        'NPA > NPA', 'NPA > SETTLED', 'NPA > WRITTEN_OFF',
        'SETTLED > SETTLED', 'WRITTEN_OFF > WRITTEN_OFF', 'CLOSED > CLOSED'
    ), false) AS is_state_jump_violation
FROM cdc_loan_status
