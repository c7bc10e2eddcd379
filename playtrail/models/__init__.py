"""Player behaviour models trained on the event log."""
