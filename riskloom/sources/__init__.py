"""Input table readers, result table writers, and scratch space on shared storage."""
