"""Structured Streaming forms of the jobs: checkpointed stream stages and the tables that hold their state."""
