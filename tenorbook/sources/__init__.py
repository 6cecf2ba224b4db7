"""Input readers, dataset writers and storage for incrementally loaded tables."""
