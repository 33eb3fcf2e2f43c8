"""Structured Streaming jobs: the bronze, silver and gold layers and their pipeline."""
