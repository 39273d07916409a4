"""Near-duplicate removal using MinHash signatures, LSH forest candidate generation and exact verification."""
