"""Structured Streaming jobs over the school network's tables.

Each job takes ``(spark, data_dir, output_dir, interval)`` and processes its input table's files as they arrive.
Without an ``interval``, it processes all available data and returns the stored result. With a trigger interval such
as ``"1 minute"``, it keeps running. When restarted with the same ``output_dir``, it resumes from its checkpoint
without double counting. Use a separate ``output_dir`` for each job.

No watermark is set because records and their duplicates can arrive months late and must still be processed.
"""
