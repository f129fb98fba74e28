"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes a streaming DataFrame of raw log rows (from
files, a message bus or any other source), an output folder and a
checkpoint folder, and starts the query. Progress, operator state and
waiting rows live in the checkpoint, so a stopped query resumes where it
left off; outputs are written either by the file sink (exactly once through
its metadata log) or per micro-batch into a folder named by the batch id, so
a replayed batch overwrites its own output instead of duplicating it.
"""
