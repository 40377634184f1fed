"""Writers: headered CSV folders, an ordered sharded export, and JDBC tables."""
