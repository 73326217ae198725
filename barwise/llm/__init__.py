"""Training-data operators: formatting, search, deduplication, scanning, packing, extraction and tokenising of text."""
