"""Text-corpus operators: archives, extraction, scoring, near duplicates, search, mixing and packing."""
