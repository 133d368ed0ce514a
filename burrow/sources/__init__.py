"""Sources and sinks: typed table reads, landed JSON bodies, bronze batches, versioned tables."""
