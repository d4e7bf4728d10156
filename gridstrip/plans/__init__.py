"""Composite jobs that chain operators into one plan (downloads, pricing, dashboards)."""
