"""Incremental jobs that keep silver lines and reports current as files arrive."""
