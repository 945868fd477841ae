"""DataFrame-to-DataFrame building blocks: staging, enrichment, marts, reports, checks."""
