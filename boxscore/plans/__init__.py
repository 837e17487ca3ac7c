"""Runnable jobs: each public function takes (spark, root, ...) and returns a DataFrame.

``root`` is the folder holding one Parquet table per input name.
"""
