"""Structured Streaming jobs.

Responses can arrive hours late or more than once, and the audit must not drop any. A watermark on
poll time would drop late data, and without one Spark's state store would grow unbounded. Jobs that
use poll time as event time therefore keep their state in tables, and each micro-batch reads only
the hourly or daily partitions it affects.

All batch writes are idempotent. On restart, Spark replays the unfinished batch from the checkpoint,
and the tables reach the same state as in an uninterrupted run.
"""
