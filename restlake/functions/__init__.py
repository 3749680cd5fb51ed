"""Reusable column expressions: JSON, HTTP rules, URLs, media types."""
