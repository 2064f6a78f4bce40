"""Data sources: the landing zone and warehouse tables."""
