"""Tests for `tillwise.streaming`."""
