"""Structured Streaming jobs: Landing drains and stateful run-log and replica streams."""
