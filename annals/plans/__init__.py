"""End-to-end jobs that read sources, run operators and publish tables."""
