"""Tests for `tillwise.plans`."""
