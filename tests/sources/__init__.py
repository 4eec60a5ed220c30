"""Tests for `tillwise.sources`."""
