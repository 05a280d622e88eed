"""Structured Streaming variants of the batch jobs over the arriving event feed."""
