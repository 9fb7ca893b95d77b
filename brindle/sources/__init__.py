"""Reading the registry and cereal tables, CSV text and written results."""
