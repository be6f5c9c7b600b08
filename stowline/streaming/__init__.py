"""Streaming jobs. Each job resumes from a checkpoint and applies every micro-batch exactly once."""
