"""Writers: partitioned stage tables, keyed tables merged by upsert, run markers."""
