"""Column expressions shared by the operators: money, dates, literals, hashes and text parsing."""
