"""Readers and writers for source tables, published tables, workbooks and quoted text."""
