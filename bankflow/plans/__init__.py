"""End-to-end bronze loads: one ``ingest`` function driven by a pipeline description."""
