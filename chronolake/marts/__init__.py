"""Retail data models and reports, implemented as DataFrame transformations."""
