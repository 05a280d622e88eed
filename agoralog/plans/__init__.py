"""End-to-end jobs composed from the operators: reporting, generation, loading, request serving."""
