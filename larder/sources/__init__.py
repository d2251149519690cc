"""Raw sources: schemas and readers."""
