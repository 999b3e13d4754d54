"""Table-level building blocks: cleaning, lookups, ranking, quality audits,
identity resolution and rent estimation."""
