"""ML jobs. Each builds features in Spark, saves its model and scores with the saved copy."""
