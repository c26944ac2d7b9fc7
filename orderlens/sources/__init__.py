"""Reading raw exports and writing results: schemas, raw tables, CSV, warehouse."""
