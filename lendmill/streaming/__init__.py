"""Tables updated incrementally from the landing zone with Structured Streaming.

Each job takes a warehouse and the landing folder, processes the files that are new since its last run,
stops, and returns its table. No job uses a watermark: rows can arrive months late or be dated a year ahead,
and none may be dropped. Writes are idempotent, so Spark can safely replay a batch after a crash.
"""
