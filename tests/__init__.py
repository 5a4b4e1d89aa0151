"""Tests for tripflow."""
