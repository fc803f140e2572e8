"""Models trained on events and telemetry. Features are built with DataFrames and models are fitted with Spark ML."""
