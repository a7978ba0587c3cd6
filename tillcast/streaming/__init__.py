"""Structured Streaming jobs that keep tables up to date as reports arrive.

Reports can arrive months late and none may be dropped, so no watermark could ever evict state.
State that grows with the feed is therefore kept in the output tables rather than duplicated in the
state store: each micro-batch is pre-aggregated, and only the rows that it changes are written.
Pre-aggregation also prevents a high-volume ATM from skewing a single task.

Every job takes a streaming DataFrame and an output folder, and returns a ``DataStreamWriter`` for the caller to
configure with a trigger and start. Jobs use distinct table and checkpoint names, so they can share a folder.
"""
