"""textledger: word, pair and record reports over delivered text files, on Spark."""
