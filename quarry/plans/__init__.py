"""Pipelines: each public function maps (spark, data_dir) to a result DataFrame."""
