"""Landing files, raw-table schemas, the load-once loader and versioned table publishing."""
