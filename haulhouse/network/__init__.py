"""Graph analytics on locations connected by routes and accounts connected by shared identifiers."""
