"""Continuous forms of the returns fact and the sales and calls summaries (Structured Streaming)."""
