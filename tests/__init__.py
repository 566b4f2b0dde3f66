"""Tests for the eventloom library."""
