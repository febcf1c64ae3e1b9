"""Structured Streaming jobs.

Every ``start_*`` function takes a streaming DataFrame and an output directory, which also stores
the query's checkpoint. A job restarted on the same directory resumes without losing or duplicating
rows. Without an ``interval``, it processes all available data and then stops. No job uses a
watermark, because data can arrive days late and must still be included.
"""
