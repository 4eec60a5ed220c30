"""Test helpers: comparison utilities, synthetic datasets and brute-force reference models."""
