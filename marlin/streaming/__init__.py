"""Structured Streaming loads of map extract rows."""
