"""Input readers and storage for the lake's tables."""
