"""Structured Streaming jobs. Each stores its checkpoint and output under one folder and can resume after a restart."""
