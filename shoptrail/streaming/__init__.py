"""Structured Streaming jobs that incrementally update tables as new files arrive.

Rows can arrive days late and must not be dropped, so no job sets a watermark. Each job processes
the available files and returns its output table. Rerun it with the same `output_dir` to resume
from the checkpoint, or pass a trigger interval as `every` to keep it running.
"""
