"""Input schemas and readers, the vendor wide-frame reshape, and CSV text."""
