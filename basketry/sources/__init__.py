"""Feeds, tables and model artifacts: where data enters and leaves."""
