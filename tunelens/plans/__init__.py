"""End-to-end jobs that read the raw tables and write their outputs."""
