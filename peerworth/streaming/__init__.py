"""Structured Streaming jobs that keep stored tables up to date as new files arrive.

Messages can be days late, replayed at any time and split across batches in any order, and none may
be dropped by a watermark. So each job merges a batch into its tables in a way that is idempotent and
order-independent. Batching, restarts and even a lost checkpoint do not change the result.
"""
