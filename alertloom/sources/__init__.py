"""Table readers, decoders and writers."""
