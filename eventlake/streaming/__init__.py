"""Streaming stages, exactly-once micro-batch publishing and wave landing."""
