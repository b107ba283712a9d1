"""Warehouse data quality checks: profiles, audits, quality gates and reconciliation."""
