"""DataFrame operators: ingest, dictionaries, statistics, lookups, recommenders, graph work."""
