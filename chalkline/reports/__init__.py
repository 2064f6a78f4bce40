"""Reports on games, teams, players, plays and platform status."""
