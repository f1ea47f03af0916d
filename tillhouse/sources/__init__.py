"""Readers for raw tables, landing zone CSV files and nested JSON point-of-sale receipts."""
