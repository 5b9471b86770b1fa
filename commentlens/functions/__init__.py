"""Row-level functions: column expressions, plus sentiment scoring and key phrase extraction on Arrow batches."""
