"""Table operators: cleaning the extract, ordering rows, rolling statistics and normalisation."""
