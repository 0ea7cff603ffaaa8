"""DataFrame-to-DataFrame operators: framing, decoding, enrichment, latest state and history."""
