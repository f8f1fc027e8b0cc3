"""Streaming versions of the batch loads. Each can be stopped and restarted without data loss."""
