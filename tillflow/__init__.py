"""tillflow: cleaning and reporting of retail till data on Spark."""
