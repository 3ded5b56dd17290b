"""Feature transforms that are fitted once on training data and then applied to any DataFrame."""
