"""End-to-end batch jobs that validate inputs, write tables and log run metrics."""
