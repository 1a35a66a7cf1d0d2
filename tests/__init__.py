"""Tests for the areajoin library."""
