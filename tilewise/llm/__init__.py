"""Operators for preparing text corpora: filters, de-duplication, scans and packing."""
