-- A students file that already has every declared column comes through unchanged.
SELECT id, codigo, name, is_admin, strikes, blocked, stamps, stamps_today, stamps_last_date, created_at, wallet_balance, points, total_spent FROM students
