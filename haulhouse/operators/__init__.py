"""Domain-independent DataFrame operators: type casting, keys, ordered scans, intervals and graphs."""
