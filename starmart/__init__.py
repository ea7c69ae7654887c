"""Warehouse loader and incrementally refreshed customer report for a handmade-goods marketplace, on Spark."""
