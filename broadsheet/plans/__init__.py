"""End-to-end batch jobs that read paths or tables and write to directories without overwriting."""
