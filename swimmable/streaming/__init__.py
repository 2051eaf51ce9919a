"""Streaming jobs that incrementally update their output as new files arrive in an inbox folder.

Results can arrive years after sampling and must still be included, so no job sets a watermark.
State is instead keyed by pairing, station or week, and does not grow with the number of samples.
"""
