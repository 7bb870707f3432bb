"""Column expressions shared by the operators: time, symbols, numbers, JSON, alerts."""
