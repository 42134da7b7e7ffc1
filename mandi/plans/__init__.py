"""Queries over a data folder: each public function takes ``(spark, data_dir)``
plus keyword parameters and returns a lazy DataFrame."""
