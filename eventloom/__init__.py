"""Mapping-driven processing of nested JSON business events on Spark."""
