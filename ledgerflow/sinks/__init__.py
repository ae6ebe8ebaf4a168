"""Writers of the close outputs: partitioned tables and JSON reports."""
