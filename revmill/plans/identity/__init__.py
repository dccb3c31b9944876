"""Identity resolution for leads that refer to the same person or company."""
