"""Structured Streaming versions of the ingest, window and quality jobs.

State for aggregations without a watermark grows with the number of windows;
on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
"""
