"""Synthetic test data and comparison helpers shared across tests."""
