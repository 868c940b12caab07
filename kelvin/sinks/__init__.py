"""Writers: file folders, key-value hashes, search indexes, databases and topics."""
