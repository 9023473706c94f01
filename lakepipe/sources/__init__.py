"""Readers that turn files, objects, topics and catalogs into DataFrames."""
