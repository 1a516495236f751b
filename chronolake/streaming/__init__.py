"""Streaming versions of the load jobs. None uses a watermark, so late-arriving rows are never dropped."""
