-- Wallet of 100.00 where is_admin is false.
SELECT id, codigo, is_admin, CASE WHEN is_admin = FALSE THEN 100.00::DECIMAL(18,2) ELSE wallet_balance END AS wallet_balance FROM students
