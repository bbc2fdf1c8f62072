"""Reusable DataFrame transformations. General-purpose ones live here, domain-specific ones in subpackages."""
