"""End-to-end pipelines that read input files, apply the operators and write the results."""
