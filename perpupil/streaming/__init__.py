"""Streaming jobs that keep tables up to date as districts upload ledger and payroll files."""
