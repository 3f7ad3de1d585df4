"""Event-time analyses of the trip event stream and the runners that start them."""
