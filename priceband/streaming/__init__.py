"""Structured Streaming jobs that incrementally update output tables as input files arrive.

Every job takes ``(spark, data_dir, out_dir=None)``, processes the files added since its last
run with the same ``out_dir``, stops, and returns the stored result. No job uses a watermark,
because late data must never be dropped.
"""
