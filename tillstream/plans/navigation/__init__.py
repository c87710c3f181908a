"""Site navigation as a graph, with pages as nodes and visitors' page transitions as edges."""
