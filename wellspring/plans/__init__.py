"""Survey analyses composed from the operators: each takes a Survey and returns a DataFrame."""
