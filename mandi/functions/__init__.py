"""Column-level building blocks: text parsing, measures, histograms, quantiles."""
