"""Reading the input tables and writing results to shared storage."""
