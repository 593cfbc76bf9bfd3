"""Shared test helpers: input builders, assertions and brute-force reference implementations."""
