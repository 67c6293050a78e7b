"""Jobs that transform the database change log (CDC) into tables and feeds."""
