"""Structured Streaming jobs that process input incrementally and resume from a checkpoint on restart."""
