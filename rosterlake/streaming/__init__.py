"""Tables maintained by Structured Streaming.

These jobs use no watermarks, so late data is never dropped. Results are independent of batch
boundaries, arrival order and restarts.
"""
