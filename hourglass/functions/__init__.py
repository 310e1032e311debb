"""Column expressions shared by the operators: time buckets, ratios, codecs."""
