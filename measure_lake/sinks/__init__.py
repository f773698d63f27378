"""Writers: year-partitioned tables, CSV files and stored reports."""
