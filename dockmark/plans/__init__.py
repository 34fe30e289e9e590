"""End-to-end batch jobs that read input folders and write outputs to storage."""
