"""Streaming jobs whose result tables match the batch results after every micro-batch.

Events can arrive weeks late and must all be counted, so no job uses a watermark or evicts state.
Jobs that consist of a single aggregation use Spark's state store. The others keep their state in
partitioned tables: stateful joins and deduplication do not pre-aggregate, so all rows for a hot
key would go to a single task.

Every job takes a streaming DataFrame and returns its result table. By default it processes the
available data and stops, and the next call resumes from there. With an ``interval``, it keeps
running instead.
"""
