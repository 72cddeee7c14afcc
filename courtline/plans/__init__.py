"""The jobs. Each job is a DataFrame -> DataFrame function plus a `run_*` entry taking (spark, base_dir)."""
