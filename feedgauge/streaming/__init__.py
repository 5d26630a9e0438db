"""Structured Streaming monitoring jobs.

Each job reads log files as they arrive and writes its output table and checkpoint to
`output_dir`. By default it processes all available data, stops, and returns the table; rerun it
with the same `output_dir` to resume from the checkpoint. With a trigger interval such as
`every="1 minute"` it keeps running. `files_per_batch` limits the size of a micro-batch.
"""
