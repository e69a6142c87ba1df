"""DataFrame -> DataFrame jobs over landed and stored listing data."""
