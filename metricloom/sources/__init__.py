"""Reading and writing: table schemas, export parsing and crash-safe Parquet output."""
