"""Jobs: the layered pipeline runs, reports, data creation and the named query catalog."""
