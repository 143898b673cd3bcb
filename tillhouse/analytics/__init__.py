"""Reports on raw events: sales, audiences, sessions, purchase journeys and baskets."""
