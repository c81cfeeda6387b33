"""Plans built from the operators: the star schema and its reports, batch and
staged runs, climate reports, k-means climate types and Spark ML models."""
