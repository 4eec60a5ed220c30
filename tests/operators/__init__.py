"""Tests for `tillwise.operators`."""
