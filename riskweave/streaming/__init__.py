"""Structured Streaming jobs.

Each job takes the same directories as the batch jobs, reads a raw table's files as they arrive, and returns the table
it maintains. When restarted with the same output directory, it resumes where it stopped.

No job uses a watermark, because late transactions must never be dropped. The state store holds small entries under
high-cardinality keys, such as the transaction ID. Per-account state is stored in tables (see ``memory``) and
processed by the batch operators, so skewed accounts are split the same way as in the batch jobs.
"""
