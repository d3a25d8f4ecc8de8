"""Structured Streaming jobs that update KPIs incrementally as files arrive.

Rows can arrive arbitrarily late and must still be counted exactly once, so no watermark could
safely evict anything from Spark's state store. State is instead kept in a `Ledger`, a Parquet
table from which a micro-batch reads only the days or buckets it affects. Executors are stateless.

Every job takes the same options. It writes its output and checkpoint under `target` and reads at
most `files_per_batch` files per source in each micro-batch. It stops once it has caught up, unless
`every` sets a trigger interval (such as '5 minutes'). It returns the stored result.
"""
