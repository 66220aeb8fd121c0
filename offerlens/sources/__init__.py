"""Reading and writing tables, CSV files and the outbox."""
