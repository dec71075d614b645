-- Accounts newest first (null created_at first, ties by higher id), without codes, null balances as 0.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS BIGINT) AS position, id, name, is_admin,
       COALESCE(wallet_balance, 0)::DECIMAL(18,2) AS wallet_balance, COALESCE(points, 0)::DECIMAL(18,2) AS points,
       COALESCE(total_spent, 0)::DECIMAL(18,2) AS total_spent
FROM students
