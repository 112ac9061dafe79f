"""Jobs: each takes (spark, source_dir), reads the raw tables and runs operators."""
