"""Jobs that derive daily cash and holdings snapshots from the previous day's snapshots."""
