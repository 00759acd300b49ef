"""End-to-end batch jobs that connect operators to sources and write outputs in a safe order."""
