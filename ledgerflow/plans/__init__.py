"""Plans: table operations on the partitioned fact table, and the batch jobs."""
