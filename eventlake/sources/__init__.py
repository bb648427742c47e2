"""Sources and sinks: the event topic, layer folders, table folders and versioned snapshots."""
