"""Models trained on Silver tables and the customer history."""
