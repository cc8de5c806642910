"""The pipelines: shaping and ingesting deliveries, marts, dominance reports, incremental refreshes, the whole job."""
