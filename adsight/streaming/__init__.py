"""Record streams: sources, and a consumer that keeps a per-partition offset ledger."""
