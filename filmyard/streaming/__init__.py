"""Tables maintained incrementally with Structured Streaming.

None uses a watermark, because rows can arrive months late and must still be processed.
"""
