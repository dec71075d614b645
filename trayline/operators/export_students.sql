-- Account records in camelCase, null balances as 0.
SELECT id, codigo, name, is_admin AS isAdmin, COALESCE(wallet_balance, 0)::DECIMAL(18,2) AS walletBalance,
       COALESCE(points, 0)::DECIMAL(18,2) AS points, COALESCE(total_spent, 0)::DECIMAL(18,2) AS totalSpent
FROM students
