"""Jobs: each function takes (spark, base_dir) and returns the job's result."""
