"""Operators for preparing text corpora: language, toxicity, duplicates, packing, sharding, web pages."""
