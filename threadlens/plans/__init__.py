"""End-to-end batch pipelines that chain operators and write results to an output directory."""
