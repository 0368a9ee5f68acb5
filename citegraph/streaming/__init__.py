"""Structured Streaming jobs that incrementally update tables as files arrive in an input directory.

None uses a watermark: a citation can be indexed years after the citing work and must still be counted.
"""
