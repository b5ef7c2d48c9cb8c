"""Reading raw extracts and publishing, reading and auditing stored tables."""
