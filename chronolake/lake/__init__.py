"""Persisted lake tables and the batch jobs that load them."""
