"""Training-data operators: filtering, deduplication, search, mixing and packing of documents."""
