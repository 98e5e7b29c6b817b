"""Streaming jobs that update published tables as hits and ratings arrive.

Hits can arrive days late and must not be dropped, so there is no watermark and Spark's state store
could never evict a row. These jobs keep their state in published tables instead, partitioned so
that each micro-batch reads only the affected partitions. For large tables it writes only changes.

Each job returns a ``DataStreamWriter`` checkpointed in the store; add a trigger and start it. On
restart Spark replays the last batch, which is safe because every job is idempotent. Static tables
are opened when a job is set up; restart it to pick up new assets, mappings or ratings.
"""
