"""Reporting tables for dashboards and analysts."""
