"""Call quality models, trained and applied on Spark."""
