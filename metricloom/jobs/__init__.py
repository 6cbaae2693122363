"""Job entry points that run a study, report or load and publish its output tables."""
