"""Sources and sinks: input tables, raw edge lists and written exports."""
