"""ETL of official sale records from yearly text files into the flat sales table."""
