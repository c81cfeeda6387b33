"""Writers: the star published as one snapshot (or as catalog tables), typed
staging datasets, month-partitioned tables replaced per touched month (the
newest-wins history among them), and small copy-on-write tables published by
manifest."""
