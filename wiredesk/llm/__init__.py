"""Text corpus preparation for language model training. Not imported by the rest of the library."""
