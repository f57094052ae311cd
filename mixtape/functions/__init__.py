"""Column-level functions: URI cleaning, seed normalisation, hash ids, ordering."""
