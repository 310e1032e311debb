"""Reading the log, the stream and the dimensions; writing the fact table and feeds."""
