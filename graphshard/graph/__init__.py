"""Properties of vertices that follow from the whole graph, computed from its edges."""
