"""Structured Streaming jobs: live carts, continuous checkout, live turnover."""
