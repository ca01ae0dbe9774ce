"""Retail reports implemented as DataFrame transformations."""
