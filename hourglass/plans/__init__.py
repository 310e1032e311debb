"""Composed jobs: loads into the fact table, reports, audits and feeds."""
