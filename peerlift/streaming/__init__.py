"""Structured Streaming jobs that keep the daily run's tables up to date between runs.

Like the daily run, these jobs include all late-arriving data, so none uses a watermark. Their final
tables match the batch results regardless of micro-batch boundaries or restarts.
"""
