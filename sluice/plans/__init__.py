"""Whole jobs: spec-driven dataflows, flows declared in rule tables, and
incremental loads of landing batches."""
