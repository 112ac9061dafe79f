"""Structured Streaming jobs with checkpointed, restartable, exactly-once sinks."""
