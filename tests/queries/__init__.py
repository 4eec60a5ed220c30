"""Tests for `tillwise.queries`."""
