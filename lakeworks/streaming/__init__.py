"""Structured Streaming jobs: page-view parsing and statistics, running log counts."""
