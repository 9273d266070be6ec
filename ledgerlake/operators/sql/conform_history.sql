-- Ledger rows with the added columns' defaults filled.
SELECT id, ledger_id, entry_date, entry_text, category, sub_category, spend_type, amount, merchant, vpa, upi_ref,
       time_period, COALESCE(cadence, 'O') AS cadence, COALESCE(divide_by, 1) AS divide_by, monthly_amount,
       COALESCE(shared_expense, 'N') AS shared_expense, COALESCE(share_ratio, 1.0000) AS share_ratio, final_amount,
       COALESCE(exclude_from_training, FALSE) AS exclude_from_training, created_at
FROM ledger_entries
