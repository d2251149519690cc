"""Build plans: stored tables, namespaces, contracts, full and incremental builds."""
