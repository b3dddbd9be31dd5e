"""Structured Streaming jobs that keep the lake up to date.

No job sets a watermark, because events can arrive weeks late and must still be processed. Every job
produces the same result as its batch counterpart, regardless of micro-batch boundaries or restarts.
"""
