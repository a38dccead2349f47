"""Input readers and writers for tables, CSV files and checkpoints."""
