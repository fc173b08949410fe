"""Jobs that read sources, apply operators and publish the results atomically."""
