"""Readers and writers for tables, text logs, reports, record shards, transforms and models."""
