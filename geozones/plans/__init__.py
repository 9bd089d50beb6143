"""End-to-end jobs that take input and output locations and write their results."""
