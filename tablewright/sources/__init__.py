"""Readers, writers, declared schemas and inline lookups."""
