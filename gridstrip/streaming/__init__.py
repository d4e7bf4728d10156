"""Structured Streaming jobs: landing, alerts and headroom per arriving version."""
