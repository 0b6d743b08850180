"""Query operators over the club tables."""
