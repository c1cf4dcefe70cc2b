"""Build and maintain the search documents of a research file catalog on Apache Spark."""
