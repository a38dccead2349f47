"""Tables that are updated incrementally as files arrive.

Rows can arrive weeks late and must not be dropped, so no watermark could safely evict keys from
Spark's state store. Instead, each micro-batch writes its output as a separate small table, and
these are merged on read by keeping the latest, earliest or distinct rows. A batch's cost thus
depends only on its size, existing data is not rewritten, and results are unaffected by
duplicates, replays or arrival order.
"""
