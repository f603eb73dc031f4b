"""Load, model and analyse the activity of code repositories on Apache Spark."""
