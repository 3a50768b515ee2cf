"""Profile, clean and encode very wide tables, and train binary classifiers on them, with Spark."""
