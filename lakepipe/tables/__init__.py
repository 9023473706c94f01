"""Versioned tables over plain Parquet folders."""

__all__ = []
