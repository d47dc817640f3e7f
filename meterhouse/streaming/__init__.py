"""Structured Streaming jobs that keep a warehouse up to date as files arrive.

None uses a watermark, so trips are never dropped for arriving late.
"""
