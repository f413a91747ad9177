"""Analyses of the timestamped touch log: attribution, customer journeys and delays."""
