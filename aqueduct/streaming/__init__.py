"""Structured Streaming jobs that keep ledgers and zone reports current as billing cells arrive."""
