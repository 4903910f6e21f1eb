"""Jobs on the decoded change log: table state, history, continuous queries and data quality."""
