"""Event sources: the five feeds, their tables and topics, and message decoding."""
