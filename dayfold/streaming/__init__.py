"""Long-running streaming jobs. Each resumes from its checkpoint directory with exactly-once semantics."""
