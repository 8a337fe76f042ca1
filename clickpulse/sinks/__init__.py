"""Writers: text folders, JDBC tables, key-value hashes, message topics."""
