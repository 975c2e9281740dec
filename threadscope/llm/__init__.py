"""Preparing training text for language models: filters, de-duplication, privacy, scoring and sharding."""
