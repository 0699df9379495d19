"""Column expressions shared by the operators (dates, money, text, rules)."""
