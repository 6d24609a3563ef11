"""Statistical models built on the warehouse. State that grows with the data is stored in tables."""
