"""Models learned from mappings, the graph and the logs. Each can be trained, saved and applied."""
