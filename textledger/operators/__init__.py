"""DataFrame-to-DataFrame building blocks: words, sequences, records, ranking."""
