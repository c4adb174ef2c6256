"""Game and position models, and the Spark jobs that train them."""
