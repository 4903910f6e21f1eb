"""Input tables, their schemas, and decoders for the raw change feeds."""
