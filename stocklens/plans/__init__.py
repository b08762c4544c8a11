"""Jobs: each function takes a SparkSession and the folder holding the six
tables and returns the result DataFrame of one analysis or check."""
