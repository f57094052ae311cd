"""Plans: assets derived from one input, the batch ETL run, and the named jobs."""
