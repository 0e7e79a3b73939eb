"""Business reports on demand, revenue, prices and ingredients."""
