"""Tables maintained incrementally with Structured Streaming.

Reviews arrive weeks late and edits years late, and none may be dropped, so a watermark could never evict
state. The streams therefore persist their state in tables instead of on the executors. This also keeps
adaptive query execution (AQE) enabled within each micro-batch to handle skewed keys. The state tables are
partitioned by month or by a hash of the id, and each batch reads and compacts only the affected partitions.

Every write is labelled with its batch id, so replaying a batch after a failure is idempotent.
"""
