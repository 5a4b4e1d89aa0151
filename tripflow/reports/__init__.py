"""Read-only reports on exports, riders, routes and stations."""
