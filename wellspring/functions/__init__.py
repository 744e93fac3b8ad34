"""Column expressions shared by the survey reports (labels, arithmetic, rules)."""
