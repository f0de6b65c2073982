"""Graph algorithms built on joins and aggregations, and reports on cell and call networks.

Edges have `src`, `dst` and `weight` columns; undirected graphs store each edge in both directions.
No step collects a node's adjacency list, so high-degree nodes do not cause straggler tasks. Every
iteration is materialised to shared storage, so losing an executor recomputes at most one step.
"""
