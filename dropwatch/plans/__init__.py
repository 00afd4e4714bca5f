"""Multi-stage plans: finance, sentiment, trend, master, feature history."""
